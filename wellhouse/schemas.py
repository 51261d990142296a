"""Explicit schemas for all inputs, lake tables and warehouse tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(10, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw input

REGISTRY_COLUMNS = (
    "uwi_display_format",
    "key_list_of_wells",
    "update_flag",
    "well_name",
    "field_code",
    "pool_code",
    "os_area_code",
    "os_dep_code",
    "license_no",
    "licence_status",
    "license_issue_date",
    "licensee_code",
    "agent_code",
    "operator_code",
    "fin_drl_date",
    "well_total_depth",
    "well_stat_code",
    "well_stat_date",
    "fluid_short_desc",
    "mode_short_desc",
    "type_short_desc",
    "structure_short_desc",
    "scheme_type",
    "scheme_sub_type",
)
REGISTRY = schema(**dict.fromkeys(REGISTRY_COLUMNS, TEXT))
REGISTRY_LINES = schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
REGISTRY_TABLE = schema(schema(line_id=LONG, file_name=TEXT), REGISTRY)
LINE_REJECTS = schema(REGISTRY_LINES, field_count=IntegerType())
WELL_EXTRACTS = schema(schema(row_id=LONG, run_date=DATE, landed_at=TIME), REGISTRY)
PRICE_PAGES = schema(
    page_id=LONG,
    run_date=DATE,
    fetched_at=TIME,
    series_code=TEXT,
    page_offset=IntegerType(),
    body=TEXT,
)

# Lake tables. The run date is stored in the partition path, not in the data files.

PRICE_RECORD = schema(
    period=TEXT, value=TEXT, series_description=TEXT, product_name=TEXT, units=TEXT
)
WELL_TYPE = schema(fluid_desc=TEXT, mode_desc=TEXT, type_desc=TEXT, structure_desc=TEXT)
TYPED_WELL = schema(
    schema(
        well_id=TEXT,
        well_key_id=TEXT,
        well_name=TEXT,
        field_code=TEXT,
        pool_code=TEXT,
        licence_number=TEXT,
        licence_status=TEXT,
        licence_issue_date=DATE,
        licensee_code=TEXT,
        operator_code=TEXT,
        fin_drl_date=DATE,
        well_total_depth=AMOUNT,
        well_stat_code=TEXT,
        well_stat_date=DATE,
    ),
    WELL_TYPE,
    batch_id=TEXT,
)
INGESTION_METADATA = schema(row_id=LONG, landed_at=TIME)

BRONZE_WELLS = schema(INGESTION_METADATA, REGISTRY)
BRONZE_PRICES = schema(
    schema(page_id=LONG, record_no=IntegerType(), fetched_at=TIME, series_code=TEXT),
    PRICE_RECORD,
)
SILVER_WELLS = schema(
    INGESTION_METADATA, TYPED_WELL, ingestion_date=TIME, source_file=TEXT
)
WELL_REJECTS = schema(
    INGESTION_METADATA,
    well_id=TEXT,
    well_name=TEXT,
    licence_number=TEXT,
    licence_status=TEXT,
    licence_issue_date=TEXT,
    operator_code=TEXT,
    well_total_depth=TEXT,
    reject_reason=TEXT,
    quarantine_date=TIME,
)
RAW_PAGES = StructType([field for field in PRICE_PAGES if field.name != "run_date"])
PRICE_REJECTS = schema(schema(series_code=TEXT), PRICE_RECORD, reject_reason=TEXT)
LAKE_PRICES = schema(
    series_code=TEXT,
    price_date=DATE,
    oil_price_usd=AMOUNT,
    series_description=TEXT,
    loaded_at=TIME,
)

# Staging

# The strict merge uses ``row_id`` to identify the latest row for each well.
STAGING_WELLS = schema(TYPED_WELL, ingestion_date=TIME, row_id=LONG)
STAGING_PRICES = schema(schema(series_code=TEXT), PRICE_RECORD)

# Maximum column lengths, in characters, declared by a relational copy of the well staging table.
STAGING_MAX_LENGTHS = {
    "well_id": 30,
    "well_key_id": 20,
    "well_name": 50,
    "field_code": 10,
    "pool_code": 10,
    "licence_number": 15,
    "licence_status": 20,
    "licensee_code": 10,
    "operator_code": 10,
    "well_stat_code": 15,
    "fluid_desc": 25,
    "mode_desc": 25,
    "type_desc": 25,
    "structure_desc": 25,
}

# Star schema

AUDIT_TIMESTAMPS = schema(created_at=TIME, updated_at=TIME)
SCD2_METADATA = schema(
    schema(effective_from=DATE, effective_to=DATE, is_current=FLAG), AUDIT_TIMESTAMPS
)
OPERATOR_ATTRIBUTES = schema(operator_code=TEXT, licensee_code=TEXT)
WELL_ATTRIBUTES = schema(
    well_id=TEXT,
    well_name=TEXT,
    field_code=TEXT,
    licensee_code=TEXT,
    operator_code=TEXT,
    well_total_depth=AMOUNT,
    well_stat_code=TEXT,
    fluid_desc=TEXT,
    mode_desc=TEXT,
)
SNAPSHOT_ATTRIBUTES = schema(
    well_id=TEXT,
    operator_code=TEXT,
    licence_status=TEXT,
    fluid_desc=TEXT,
    mode_desc=TEXT,
    field_code=TEXT,
    well_total_depth=AMOUNT,
)
# A change in any of these columns creates a new SCD2 version of the well.
TRACKED_WELL_COLUMNS = ("operator_code", "well_stat_code", "mode_desc")

DIM_OPERATOR = schema(schema(operator_sk=LONG), OPERATOR_ATTRIBUTES, SCD2_METADATA)
DIM_WELL = schema(schema(well_sk=LONG), WELL_ATTRIBUTES, SCD2_METADATA)
DIM_LICENCE_STATUS = schema(
    licence_status_sk=LONG, licence_status=TEXT, updated_at=TIME
)
DIM_WELL_TYPE = schema(schema(well_type_sk=LONG), WELL_TYPE, updated_at=TIME)
FACT_OIL_PRICE = schema(
    schema(
        oil_price_sk=LONG,
        series_code=TEXT,
        price_date=DATE,
        oil_price_usd=AMOUNT,
        series_description=TEXT,
    ),
    AUDIT_TIMESTAMPS,
)
WELL_SNAPSHOTS = schema(
    schema(snapshot_sk=LONG, snapshot_date=DATE), SNAPSHOT_ATTRIBUTES, created_at=TIME
)
MARKET_TREND = schema(
    snapshot_date=DATE,
    operator_code=TEXT,
    latest_oil_price_usd=AMOUNT,
    total_wells=LONG,
    avg_well_depth=DoubleType(),
)
