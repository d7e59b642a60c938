"""Builders for small test inputs. All people, numbers and messages here are synthetic."""

import json
import textwrap
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedgate.config.model import (
    FIELDS_SCHEMA,
    RULES_SCHEMA,
    SETTINGS_SCHEMA,
    CheckerConfig,
)
from feedgate.operators.rulebook import RuleBook
from feedgate.session import as_struct, create_local_df
from feedgate.sources.feeds import MESSAGE_SCHEMA

START = datetime(2025, 3, 3)


def make_image(values):
    return {
        name: {"type": "null:STRING", "value": value} for name, value in values.items()
    }


def record(
    table="baseinfo", after=None, before=None, opcode="I", key="idcard", **overrides
):
    image_values = {"afterData": after, "beforeData": before}
    images = {
        name: make_image(values)
        for name, values in image_values.items()
        if values is not None
    }
    metadata = {
        "databasename": "test",
        "tablename": table,
        "opcode": opcode,
        "type": "mysql",
        "keyfields": key,
    }
    return metadata | {"allfields": images} | overrides


def make_envelope(*records):
    return json.dumps({"data": list(records)}, ensure_ascii=False)


def make_change(table="baseinfo", after=None, **options):
    return make_envelope(record(table, after, **options))


def message(msg_id, text, **columns):
    defaults = {
        "topic": "mixed-topic",
        "partition_no": 0,
        "offset_no": msg_id,
        "msg_key": f"key-{msg_id}",
    }
    return (
        {
            "msg_id": msg_id,
            "msg_value": text,
            "received_at": START + timedelta(minutes=msg_id),
        }
        | defaults
        | columns
    )


def messages(spark, texts):
    return create_local_df(
        spark,
        (message(msg_id, text) for msg_id, text in enumerate(texts, 1)),
        MESSAGE_SCHEMA,
    )


def rule(field, rule_type, table="baseinfo", enabled=True, **parameters):
    return {
        "table_name": table,
        "field_name": field,
        "rule_type": rule_type,
        "enabled": enabled,
    } | parameters


def make_field_definition(table, field, field_type="STRING", nullable=True, key=None):
    return {
        "table_name": table,
        "field_name": field,
        "field_type": field_type,
        "is_nullable": nullable,
        "is_primary_key": key,
    }


def setting(table, **overrides):
    flags = dict.fromkeys(
        ("enabled", "auto_create_table", "write_to_topic", "write_to_db"), True
    )
    return {"table_name": table, "topic": "mixed-topic"} | flags | overrides


def with_ids(rows, id_column):
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, 1)]


def config(spark, rules=(), settings=(), fields=(), **options):
    return CheckerConfig(
        create_local_df(spark, with_ids(rules, "rule_id"), RULES_SCHEMA),
        create_local_df(spark, with_ids(settings, "setting_id"), SETTINGS_SCHEMA),
        create_local_df(spark, with_ids(fields, "field_id"), FIELDS_SCHEMA),
        **options,
    )


def book(spark, *config_tables, **options):
    return RuleBook.compile(spark, config(spark, *config_tables, **options))


def write_parquet(path, rows, schema):
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(as_struct(schema).toNullable())
        ),
        path,
    )


def write_stream_file(folder, rows, schema=MESSAGE_SCHEMA):
    """Atomically add a Parquet file to a streaming source folder."""
    folder.mkdir(parents=True, exist_ok=True)
    write_parquet(folder / ".landing", rows, schema)
    (folder / ".landing").rename(folder / f"{uuid.uuid4().hex}.parquet")


def delete_last_commit(job_folder):
    """Simulate a crash after a job wrote its last batch but before it committed the checkpoint."""
    commits_dir = Path(str(job_folder)) / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def save(path, text):
    """Write a configuration file atomically, so that a running job never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(".saving")
    temp_path.write_text(textwrap.dedent(text), "utf-8")
    temp_path.replace(path)
