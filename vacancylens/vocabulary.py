"""Keywords and output labels used by the Spark jobs.

Phrases are lowercase. Classification mappings are evaluated in order; the first match wins.
"""

from collections.abc import Iterable
from typing import NamedTuple


class Phrase(NamedTuple):
    """A literal search phrase and the label assigned when it matches.

    If whole_word is set, the match must not be adjacent to a letter, digit or underscore.
    """

    kind: str
    label: str
    phrase: str
    whole_word: bool = False


# Defaults for missing values. They are treated as regular values in keys, merges and rankings.
UNKNOWN_TITLE = "Data Professional"
UNKNOWN_COMPANY = "Exciting Company"
UNKNOWN_TOWN = "Germany"
NO_LINK = "No Link"
NO_EXTERNAL_URL = "No external URL"
NOT_SPECIFIED = "Not specified"
UNKNOWN_LEVEL = "Unknown"

# The two values of remote_status.
REMOTE = "Fully Remote / Home office possible"
ON_SITE = "Not specified / On-site"

# Title substrings to include and exclude when filtering for data roles.
RELEVANT_TITLE_KEYWORDS = (
    "data",
    "analyst",
    "analyt",
    "engineer",
    "intelligence",
    "scientist",
    "bi",
    "developer",
    "entwicklung",
    "cloud",
    "ml",
    "ai",
    "ki ",
    "künstliche intelligenz",
    "artificial",
    "dwh",
    "reporting",
    "dashboard",
    "statist",
)
EXCLUDED_TITLE_KEYWORDS = (
    "support",
    "helpdesk",
    "systemadministrator",
    "netzwerk",
    "hardware",
    "first-level",
    "ausbildung",
    "handelsfachwirt",
    "abiturientenprogramm",
    "duales studium b.a.",
    "verkäufer",
    "kaufmann",
    "kauffrau",
    "marktleiter",
    "betriebswirt",
    "filialteamleitung",
)

# Title substrings per role, seniority tier and workplace mode, each with its default.
ROLE_KEYWORDS = {
    "Analytics Engineer": ("analytics engineer",),
    "Data Engineer": ("data engineer", "dateningenieur", "cloud engineer"),
    "Data Scientist": ("data scientist", "data science", "machine learning", "ml"),
    "Data Analyst / BI Specialist": (
        "analyst",
        "analytics",
        "bi",
        "business intelligence",
    ),
}
OTHER_ROLE = "Other Data Professional"
ALL_ROLES = "All Tech Roles"
TIER_KEYWORDS = {
    "Senior / Lead": ("senior", "lead", "principal", "head", "erfahren"),
    "Junior": ("junior", "trainee", "einsteiger", "entry"),
}
OTHER_TIER = "Regular / Mid-Level"
WORKPLACE_KEYWORDS = {
    "Full Remote": ("remote", "homeoffice", "home office", "telearbeit"),
    "Hybrid": ("hybrid", "teilzeit ho", "flexibel", "vor ort/ho"),
}
OTHER_WORKPLACE = "On-Site / Unspecified"

# Whole-word keywords used to infer the experience level from the job title and description.
EXPERIENCE_LEVELS = ("Junior", "Regular", "Senior", "Lead")
DEFAULT_LEVEL = "Regular"
TITLE_LEVEL_WORDS = {
    "Lead": (
        "lead",
        "principal",
        "chief",
        "head",
        "leiter",
        "teamlead",
        "manager",
        "architect",
        "cto",
    ),
    "Senior": ("senior", "sr", "experienced", "erfahren", "professional", "expert"),
    "Junior": (
        "junior",
        "jr",
        "entry",
        "trainee",
        "absolvent",
        "praktikum",
        "praktikant",
        "associate",
    ),
}
TEXT_LEVEL_WORDS = {
    "Lead": (
        "teamleitung",
        "abteilungsleitung",
        "fachliche leitung",
        "führungsverantwortung",
        "personalverantwortung",
    ),
    "Senior": ("senioren", "langjährige erfahrung", "experte", "expertin"),
    "Junior": ("berufseinstieg", "traineeprogramm", "erste erfahrungen"),
}

# Keyword and domain used to detect job board pages that only link to an external portal.
PLACEHOLDER_WORD = "kooperationspartner"
PARTNER_PORTAL = "ams.at"

# Countries inferred from the postal code.
GERMANY, AUSTRIA, SWITZERLAND = COUNTRIES = ("Deutschland", "Österreich", "Schweiz")

# Job description substrings that set each requirement flag.
REQUIREMENT_KEYWORDS = {
    "matches_wirtschaftsinformatik": ("wirtschaftsinformatik", "business informatics"),
    "matches_informatik": (
        "informatik",
        "computer science",
        "tech-studium",
        "software engineering",
    ),
    "matches_mathematik_statistik": (
        "mathematik",
        "statistik",
        "mathematics",
        "statistics",
        "data science studium",
    ),
    "verlangt_studium": (
        "studium",
        "universitätsabschluss",
        "bachelor",
        "master",
        "diplom",
        "degree",
    ),
    "requires_bachelor": ("bachelor", "b.sc.", "b.a."),
    "requires_master": ("master", "m.sc.", "m.a."),
    "requires_phd": (
        "phd",
        "promotion",
        "dr.",
        "doctorate",
        "wissenschaftlicher mitarbeiter",
    ),
    "eu_ai_act_relevant": (
        "ai act",
        "ai-act",
        "ki-gesetz",
        "ki governance",
        "ai governance",
    ),
    "data_governance_required": (
        "data governance",
        "daten-governance",
        "datenschutz",
        "gdpr",
        "dsgvo",
        "data privacy",
    ),
    "focuses_on_data_quality": (
        "data quality",
        "datenqualität",
        "data qa",
        "data cleaning",
        "datenbereinigung",
    ),
}

# Flags loaded into the warehouse, mapped to their requirement name and category.
REQUIREMENT_NAMES = {
    "matches_wirtschaftsinformatik": ("Wirtschaftsinformatik", "Education"),
    "matches_informatik": ("Informatik", "Education"),
    "matches_mathematik_statistik": ("Mathematik/Statistik", "Education"),
    "verlangt_studium": ("Abgeschlossenes Studium", "Education"),
    "requires_phd": ("Promotion/PhD", "Education"),
    "eu_ai_act_relevant": ("EU AI Act Compliance", "Governance & Quality"),
    "data_governance_required": ("Data Governance & Privacy", "Governance & Quality"),
    "focuses_on_data_quality": ("Data Quality & QA", "Governance & Quality"),
}
EDUCATION_CATEGORIES = ("EDUCATION", "DEGREE", "QUALIFICATION")
LANGUAGE_KIND_MARKER = "LANG"
LANGUAGE_CATEGORY = "Language"

# Labels for "no technology found". The first is current; the others appear in historical data.
FALLBACK_LABELS = (
    "Classic Tools / Open Research",
    "Klassische Tools / Open Research",
    "Klassische Tools / Offene Recherche",
)
FALLBACK_LABEL = FALLBACK_LABELS[0]

# Technology label categories used in reports.
CONCEPTS = (
    "ETL/ELT",
    "Machine Learning",
    "Deep Learning",
    "NLP",
    "Time Series",
    "LLM & Prompting",
    "AI Agents",
    "RAG & Vector DBs",
)
CLOUD_PROVIDERS = ("AWS", "Azure", "GCP")
BI_TOOLS = ("Power BI", "Tableau", "Looker", "Metabase", "Qlik", "Excel")

# Default phrases per technology, used when no custom vocabulary table is provided.
TECHNOLOGY_KIND = "technology"
TECHNOLOGY_KEYWORDS = {
    "Python": (
        "python",
        "pandas",
        "numpy",
        "scikit",
        "pyspark",
        "scipy",
        "statsmodels",
    ),
    "R": (" r ", "r-studio", "rstudio", "ggplot2"),
    "SQL": ("sql", "postgres", "oracle", "mariadb"),
    "Unix/Shell": ("unix", "command line", "kommandozeile", "bash", "shell"),
    "Git/Version Control": (
        "git",
        "github",
        "gitlab",
        "bitbucket",
        "versionskontrolle",
    ),
    "AWS": (
        "aws",
        "rds",
        "glue",
        "iam",
        "vpc",
        "amazon web services",
        "aws s3",
        "s3 bucket",
        "ec2",
        "redshift",
        "lambda",
    ),
    "GCP": ("gcp", "google cloud", "bigquery", "vertex ai", "looker studio"),
    "Azure": ("azure", "synapse", "data factory"),
    "Terraform": ("terraform", "infrastructure as code", "iac"),
    "ETL/ELT": ("etl", "elt", "data pipeline", "datenpipeline", "data integration"),
    "Airflow": ("airflow",),
    "Prefect/Dagster": ("prefect", "dagster"),
    "dbt": ("dbt", "data build tool", "data-build-tool"),
    "Webhooks/APIs": ("webhook", "rest api", "rest-api", "api integration"),
    "n8n/Low-Code": (
        "n8n",
        "low-code",
        "low code",
        "workflow-automatisierung",
        "make.com",
        "zapier",
    ),
    "Spark": ("spark",),
    "Databricks": ("databricks",),
    "Kafka": ("kafka", "event streaming", "data streaming"),
    "Snowflake": ("snowflake",),
    "Microsoft Fabric": ("fabric",),
    "Hadoop/Hive": ("hadoop", "hive", "mapreduce"),
    "NoSQL": ("nosql", "mongodb", "cassandra", "redis", "dynamodb"),
    "Docker": ("docker",),
    "Kubernetes": ("kubernetes", "k8s", "helm"),
    "Power BI": ("power bi", "powerbi", "dax"),
    "Tableau": ("tableau",),
    "Metabase": ("metabase",),
    "Qlik": ("qlik",),
    "Looker": ("looker",),
    "Excel": ("excel", "tabellenkalkulation", "vba", "spreadsheets"),
    "Machine Learning": (
        "ml",
        "machine learning",
        "scikit-learn",
        "regression",
        "classification",
        "clustering",
        "k-means",
        "random forest",
    ),
    "Deep Learning": (
        "deep learning",
        "tensorflow",
        "keras",
        "pytorch",
        "neural networks",
        "neuronale netze",
    ),
    "NLP": ("nlp", "natural language processing", "text mining", "textanalyse"),
    "Time Series": ("time series", "zeitreihen", "forecasting"),
    "LLM & Prompting": (
        "llm",
        "large language model",
        "prompt engineering",
        "prompting",
        "gpt-4",
        "claude",
    ),
    "AI Agents": (
        "ai agents",
        "ki-agenten",
        "ki agenten",
        "autonomous agents",
        "langchain",
        "crewai",
        "autogen",
    ),
    "RAG & Vector DBs": (
        "rag",
        "retrieval-augmented",
        "knowledge engineering",
        "rag canvas",
        "vector database",
        "chromadb",
        "pinecone",
    ),
}
# Match these as whole words only, to avoid false positives in common words ("digital", "Welt").
WHOLE_WORD_KEYWORDS = (
    "git",
    "aws",
    "rds",
    "glue",
    "iam",
    "vpc",
    "etl",
    "elt",
    "ml",
    "rag",
)

# German-to-English names of languages commonly required in job postings.
LANGUAGE_NAMES = {
    "Deutsch": "German",
    "Englisch": "English",
    "Französisch": "French",
    "Italienisch": "Italian",
    "Spanisch": "Spanish",
}

DEFAULT_VOCABULARY = tuple(
    Phrase(TECHNOLOGY_KIND, label, keyword, keyword in WHOLE_WORD_KEYWORDS)
    for label, keywords in TECHNOLOGY_KEYWORDS.items()
    for keyword in keywords
) + tuple(
    Phrase("language", label, keyword.lower(), whole_word=True)
    for label, english_name in LANGUAGE_NAMES.items()
    for keyword in (label, f"{label}kenntnisse", english_name)
)
REQUIREMENT_PHRASES = tuple(
    Phrase("requirement", flag, keyword)
    for flag, keywords in REQUIREMENT_KEYWORDS.items()
    for keyword in keywords
)


def get_technology_phrases(vocabulary: Iterable[Phrase]) -> list[Phrase]:
    return [phrase for phrase in vocabulary if phrase.kind == TECHNOLOGY_KIND]


def get_language_phrases(vocabulary: Iterable[Phrase]) -> list[Phrase]:
    return [
        phrase for phrase in vocabulary if LANGUAGE_KIND_MARKER in phrase.kind.upper()
    ]
