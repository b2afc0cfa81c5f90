"""Text extraction and tagging queries over the stored pages."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.functions import extraction
from vacancylens.operators import enrichment, history, pages
from vacancylens.sources.tables import InputTables
from vacancylens.vocabulary import DEFAULT_VOCABULARY


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's visible text, extracting it from the HTML when no text was stored."""
    return pages.analyse_frames(
        InputTables(spark, data_dir).pages(), "page_text", "from_html"
    )


def combine_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the text of each page's frames."""
    return pages.combine_frames(InputTables(spark, data_dir).pages())


def tag_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each frame with the technologies it mentions."""
    tables = InputTables(spark, data_dir)
    return pages.tag_technologies(tables.pages(), tables.vocabulary())


def flag_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the degree, subject and governance requirements in each frame."""
    return pages.flag_requirements(InputTables(spark, data_dir).pages())


def extract_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the advertised salary range from each frame."""
    salary = extraction.extract_salary("page_text").alias("salary_extracted")
    return pages.analyse_frames(InputTables(spark, data_dir).pages(), salary)


def extract_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the maximum number of years mentioned in each frame."""
    years = extraction.extract_years("page_text").alias("years")
    return pages.analyse_frames(InputTables(spark, data_dir).pages(), years)


def experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each observed posting as Lead, Senior, Junior or Regular from its latest title and page text."""
    tables = InputTables(spark, data_dir)
    return enrichment.classify_experience(
        history.get_latest_sightings(tables.sightings()), tables.pages()
    )


def resolve_posting_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the description page and final salary for each posting in the latest snapshot."""
    tables = InputTables(spark, data_dir)
    snapshot = history.latest_snapshot(tables.sightings(), required=False)
    return enrichment.resolve_text(snapshot, tables.pages(), tables.vocabulary())


def phrase_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vocabulary phrase's match count and the impact of removing it."""
    tables = InputTables(spark, data_dir)
    return pages.audit_phrases(tables.pages(), tables.vocabulary())


def language_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language requirements of the postings in the latest run."""
    tables = InputTables(spark, data_dir)
    current_postings = history.drop_missing_links(
        history.filter_latest_run(tables.sightings(), required=False)
    )
    return pages.language_demand(current_postings, tables.pages(), tables.vocabulary())


def vocabulary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tags retained, added and removed when the vocabulary table replaces the built-in vocabulary."""
    tables = InputTables(spark, data_dir)
    return pages.compare_vocabularies(
        tables.pages(), DEFAULT_VOCABULARY, tables.vocabulary()
    )
