"""Schemas and readers for the raw Parquet extracts, plus helpers for building small result DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import typed_literal

# The float columns of the usage extract, in file order.
USAGE_MEASURES = (
    "number_vmail_messages",
    "total_day_minutes",
    "total_day_calls",
    "total_day_charge",
    "total_eve_minutes",
    "total_eve_calls",
    "total_eve_charge",
    "total_night_minutes",
    "total_night_calls",
    "total_night_charge",
    "total_intl_minutes",
    "total_intl_calls",
    "total_intl_charge",
    "number_customer_service_calls",
)

# The extracts come from delimited files, so most keys and amounts are strings.
SCHEMAS = {
    "subscribers": """
        customer_id string, gender string, senior_citizen string, sim_number string, tenure_months string,
        contract_kind string, monthly_charges string, total_charges string, delivery_no int""",
    "call_usage": f"""
        state string, account string, area_code string, phone_number string, international_plan string,
        voice_mail_plan string, {", ".join(f"{measure} float" for measure in USAGE_MEASURES)}, churn string""",
    "bank_transactions": """
        trans_id bigint, account_id string, booked_on string, direction string, channel string, amount string,
        memo string, delivery_no int""",
    "bank_accounts": "account_id string, district_id string, frequency string, opened_on string",
    "bank_districts": ", ".join(f"a{number} string" for number in range(1, 17)),
    "bank_loans": """
        loan_id bigint, account_id string, granted_on string, amount string, term_months string, status string""",
    "bank_orders": """
        order_id bigint, account_id string, payee_bank string, payee_account string, amount string, purpose string""",
    "bank_holders": "holder_id bigint, born_on string, district_id string",
    "bank_dispositions": "disp_id bigint, holder_id bigint, account_id string, holder_role string",
    "bank_cards": "card_id bigint, disp_id bigint, card_kind string, issued_on string",
    "shoe_ledger": """
        line_id bigint, fecha_de_ingreso string, codigo string, material string, color string, item string,
        marca string, almacen string, boleta string, factura string, fecha string, hora string, cliente string,
        vendedor string, pares string, t_cajas string, total_usd string, desc_usd string, pago_usd string""",
    "landing_lines": "file_name string, line_no bigint, feed string, raw_line string",
}


def get_file_fields(name: str) -> list[str]:
    """Return the field names in an extract's landed files, excluding columns added during ingestion."""
    columns = (column_ddl.split()[0] for column_ddl in SCHEMAS[name].split(","))
    return [column for column in columns if column not in ("delivery_no", "line_id")]


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an extract's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema, avoiding a schema inference job. Missing columns are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of metrics or model parameters. Using Arrow keeps Python workers out of the query plan."""
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema)), parsed_schema
    )


def create_key_dataframe(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of keys, so reports can include a row for keys that have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(typed_literal(list(values), "array<string>")).alias(column_name)
    )
