"""The declared schemas of the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.config.model import (
    EDITS_SCHEMA,
    FIELDS_SCHEMA,
    RULES_SCHEMA,
    SETTINGS_SCHEMA,
)
from feedgate.sources.feeds import MESSAGE_SCHEMA

_PERSON_DETAILS = (
    "name string, sex string, age int, birthdate timestamp_ntz, birthplace string, address string, "
    "telephone string, regdatetime timestamp_ntz, updatetime timestamp_ntz, citizen decimal(10,2), "
    "creditscore double, photo binary, bloodtype string, housingareas decimal(10,2)"
)
PEOPLE_SCHEMA = f"idcard string, personid bigint, {_PERSON_DETAILS}"
PERSON_CHANGE_SCHEMA = f"personid bigint, idcard string, {_PERSON_DETAILS}"
ORDERS_SCHEMA = (
    "orderid bigint not null, userid string, orderno string, productname string, quantity int, "
    "price decimal(10,2), amount decimal(10,2), orderdate timestamp_ntz, shippingaddress string, status string, "
    "createdtime timestamp_ntz, updatetime timestamp_ntz"
)

AUDITED_FIELDS = (
    "personid bigint, idcard string, name string, sex string, age int, telephone string, bloodtype string, "
    "creditscore double, housingareas double"
)
_AUDIT_COMMON_COLUMNS = (
    "id bigint, record_key string, record_timestamp string, database_name string, table_name string, "
    f"opcode string, data_type string, {AUDITED_FIELDS}"
)
VALID_AUDIT_SCHEMA = (
    f"{_AUDIT_COMMON_COLUMNS}, log_timestamp timestamp_ntz, raw_data string"
)
INVALID_AUDIT_SCHEMA = (
    f"{_AUDIT_COMMON_COLUMNS}, failure_summary string, error_fields string, error_details string, "
    "log_timestamp timestamp_ntz, raw_data string"
)

DISPUTE_COLUMNS = (
    "record_id bigint, dw_insert_time timestamp_ntz, dispute_settlement_time timestamp_ntz, "
    "rule_description string, dispute_ticket_no string, inspection_job_id string, source string, "
    "source_dept_id string, log_timestamp timestamp_ntz"
)

TABLE_SCHEMAS = {
    "cdc_messages": MESSAGE_SCHEMA,
    "validation_rules": RULES_SCHEMA,
    "rule_edits": EDITS_SCHEMA,
    "table_fields": FIELDS_SCHEMA,
    "table_settings": SETTINGS_SCHEMA,
    "baseinfo": PEOPLE_SCHEMA,
    "orderinfo": ORDERS_SCHEMA,
    "valid_data": VALID_AUDIT_SCHEMA,
    "invalid_data": INVALID_AUDIT_SCHEMA,
    "reject_log": "log_file string, entry_text string",
    "e_baseinfo": f"id bigint, {PERSON_CHANGE_SCHEMA}, {DISPUTE_COLUMNS}",
    "quality_stats": (
        "id bigint, stat_date date, stat_hour int, table_name string, total_count int, invalid_count int, "
        "valid_count int, invalid_rate decimal(5,2), sex_error_count int, age_error_count int, "
        "telephone_error_count int, bloodtype_error_count int, creditscore_error_count int, "
        "housingareas_error_count int, created_time timestamp_ntz, updated_time timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from ``TABLE_SCHEMAS``, so no file is opened for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
