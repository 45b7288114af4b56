"""Read input tables, stored as `<name>.parquet` or `<name>.csv` files or folders in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from revtally.sources.csv_files import read_csv
from revtally.storage.folder import Folder

SCHEMAS = {
    "reps": "rep_id string, rep_name string, manager_id string, manager_name string, region string",
    "rep_activity": """
        rep_id string, rep_name string, manager_name string, week_start_date date, calls_made int,
        meetings_booked int, proposals_sent int, deals_closed int, booking_value decimal(18,2)""",
    "activity_log": """
        activity_id bigint, account_id string, rep_id string, activity_date date,
        activity_type string, notes string, logged_at timestamp_ntz""",
    "revenue_bookings": """
        deal_id bigint, account_id string, rep_id string, rep_name string, manager_name string,
        region string, product_type string, created_date date, booking_date date,
        booking_value decimal(18,2), booking_status string, stage string,
        updated_at timestamp_ntz""",
    "deal_updates": """
        update_id bigint, deal_id bigint, is_delete boolean, account_id string, rep_id string,
        booking_date date, booking_value decimal(18,2), booking_status string, stage string,
        changed_at timestamp_ntz, received_at timestamp_ntz""",
    "sponsorship_export": """
        account_id string, account_name string, sponsorship_level string, event_name string,
        sponsorship_revenue decimal(18,2), booth_size_sqft int, speaking_session string,
        region string, consecutive_years int""",
    "booked_accounts": "account_id string, account_name string, booked_revenue decimal(18,2)",
    "forecasting_data": """
        rep_id string, rep_name string, manager_name string, forecast_month date,
        cy_forecast decimal(18,2), fb_forecast decimal(18,2), actual_bookings decimal(18,2),
        product_type string, region string""",
    "commission_quota": """
        rep_id string, rep_name string, manager_name string, quota_month date,
        monthly_quota decimal(18,2), actual_bookings decimal(18,2), commission_rate decimal(6,4)""",
    "account_redirects": "old_account_id string, new_account_id string, retired_on date",
    "export_files": """
        file_id bigint, source_name string, file_name string, period_start date,
        due_at timestamp_ntz, arrived_at timestamp_ntz""",
    "export_lines": "line_id bigint, file_id bigint, line_text string",
}

# Maps the source systems' CSV header names to schema column names.
CSV_COLUMN_RENAMES = {
    "rep_activity": {"revenue": "booking_value"},
    "revenue_bookings": {
        "create_date": "created_date",
        "close_date": "booking_date",
        "Opp_Amt": "booking_value",
    },
    "commission_quota": {"month": "quota_month", "quota": "monthly_quota"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from Parquet, falling back to CSV."""
    parquet, csv = (
        Folder(spark, data_dir) / f"{name}.{ext}" for ext in ("parquet", "csv")
    )
    if not parquet.exists() and csv.exists():
        return read_csv(
            spark, csv.path, SCHEMAS[name], renames=CSV_COLUMN_RENAMES.get(name)
        )
    return spark.read.schema(SCHEMAS[name]).parquet(parquet.path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    table = Folder(spark, data_dir) / f"{name}.parquet"
    # The streaming file source accepts a single file only through a glob, hence the braces.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if table.is_file() else table.path
    )
