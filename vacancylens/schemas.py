"""Explicit schemas for every table and document that the jobs read."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vacancylens.vocabulary import REQUIREMENT_NAMES, REQUIREMENT_KEYWORDS

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
STRING_ARRAY = ArrayType(STRING)


def build_struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``parts``, followed by a nullable field for each keyword argument."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Search service

SEARCH_RESPONSES = build_struct(
    extracted_at=TIMESTAMP,
    term=STRING,
    term_rank=LONG,
    page=INT,
    fetched_at=TIMESTAMP,
    body=STRING,
)
LISTING = build_struct(
    stellenangebotsTitel=STRING,
    firma=STRING,
    referenznummer=STRING,
    externeURL=STRING,
    stellenlokationen=ArrayType(
        build_struct(adresse=build_struct(plz=STRING, ort=STRING))
    ),
    homeofficemoeglich=BOOLEAN,
    chiffrenummer=STRING,
    aenderungsdatum=STRING,
    veroeffentlichungszeitraum=build_struct(von=STRING),
)
SEARCH_BODY = build_struct(ergebnisliste=ArrayType(LISTING))

# Raw snapshots

RAW_POSTING = build_struct(
    title=STRING,
    company=STRING,
    link=STRING,
    location=STRING,
    remote_status=STRING,
    chiffrenummer=STRING,
    modification_date=STRING,
    external_url=STRING,
    published_at=STRING,
    scraped_at=TIMESTAMP,
    source_term_match=STRING,
    source_page=INT,
)
SNAPSHOT = build_struct(build_struct(extracted_at=TIMESTAMP), RAW_POSTING)
SNAPSHOT_CHANGES = build_struct(SNAPSHOT, withdrawn=BOOLEAN, batch_id=LONG)
SIGHTINGS = build_struct(build_struct(row_id=LONG, landed_at=TIMESTAMP), SNAPSHOT)

SNAPSHOT_FILES = build_struct(file_name=STRING, landed_at=TIMESTAMP, content=STRING)
# Read all fields as strings and cast them later, so one malformed value does not invalidate the whole file.
SNAPSHOT_DOCUMENT = build_struct(
    metadata=build_struct(extracted_at=STRING, total_jobs=STRING),
    jobs=ArrayType(build_struct(**dict.fromkeys(RAW_POSTING.names, STRING))),
)
FILED_POSTINGS = build_struct(build_struct(file_name=STRING, position=INT), SNAPSHOT)

# Pages and vocabulary

PAGES = build_struct(url=STRING, frame_index=INT, html=STRING, text=STRING)
PHRASES = build_struct(kind=STRING, label=STRING, phrase=STRING, whole_word=BOOLEAN)

# History

MASTER = build_struct(
    link=STRING,
    title=STRING,
    company=STRING,
    external_url=STRING,
    resolved_url=STRING,
    location=STRING,
    remote_status=STRING,
    chiffrenummer=STRING,
    published_at=STRING,
    modification_date=STRING,
    experience_level=STRING,
    salary_extracted=STRING,
    technologies=STRING_ARRAY,
    **dict.fromkeys(REQUIREMENT_KEYWORDS, BOOLEAN),
    processed_at=TIMESTAMP,
    first_seen=DATE,
    last_seen=DATE,
)
MASTER_DOCUMENT = build_struct(
    jobs=ArrayType(MASTER), metadata=build_struct(source=STRING, total_jobs=STRING)
)

# To merge late-arriving sightings in order, the history table tracks which sighting set each refreshed field
# and whether first_seen came from a sighting. These tracking columns are hidden from readers of the 26 fields.
SET_BY_COLUMNS = {
    "remote_status": "remote_status_set_by",
    "modification_date": "modification_date_set_by",
}
SIGHTING_ORDER = build_struct(extracted_at=TIMESTAMP, row_id=LONG)
TRACKED_MASTER = build_struct(
    MASTER,
    first_seen_is_sighted=BOOLEAN,
    **dict.fromkeys(SET_BY_COLUMNS.values(), SIGHTING_ORDER),
)

PARTNER_POSTINGS = build_struct(
    posting_id=LONG, company=STRING, title=STRING, location=STRING, external_url=STRING
)

# Warehouse


def _build_warehouse_schema(
    location_column: str, date_type: DataType, technologies_type: DataType
) -> StructType:
    return build_struct(
        job_id=STRING,
        job_title=STRING,
        company=STRING,
        **{location_column: STRING},
        experience_level=STRING,
        salary=STRING,
        first_seen=date_type,
        publication_date=date_type,
        last_seen=date_type,
        job_link=STRING,
        technologies=technologies_type,
        **dict.fromkeys(REQUIREMENT_NAMES, BOOLEAN),
    )


UNCHECKED_LOADS = build_struct(
    build_struct(load_id=LONG), _build_warehouse_schema("location", STRING, STRING)
)
STAGING_SOURCE = _build_warehouse_schema("location", DATE, STRING_ARRAY)
STAGING = build_struct(
    _build_warehouse_schema("original_location", DATE, STRING_ARRAY),
    postal_code=STRING,
    clean_city=STRING,
    country=STRING,
)
# The persisted staging table also includes the URL of each vacancy's description page.
STORED_STAGING = build_struct(STAGING, resolved_url=STRING)
FACT = build_struct(
    job_id=STRING,
    job_title=STRING,
    company=STRING,
    location=STRING,
    country=STRING,
    first_seen=DATE,
    publication_date=DATE,
    last_seen=DATE,
    experience_level=STRING,
    job_role=STRING,
    posting_count=INT,
)
TECHNOLOGY_BRIDGE = build_struct(job_id=STRING, tech_name=STRING)
REQUIREMENT_BRIDGE = build_struct(
    job_id=STRING, requirement_name=STRING, requirement_category=STRING
)
