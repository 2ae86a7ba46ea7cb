"""Reports over public investment records (year label, municipality, amount).

Each function takes a SparkSession and the folder holding the
``investments`` table and returns a DataFrame. The year label is compared
exactly as stored unless a function says otherwise: "2011 " and "2010.0" are
labels of their own. Amounts are summed exactly in cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.money import exact_sum_cents
from tributary.operators import reports, sketches
from tributary.sources import json_files
from tributary.sources.schemas import INVESTMENTS
from tributary.sources.tables import read_table
from tributary.streaming.workspace import new_run_folder

TABLE = "investments"
KEY = "municipio_ibge"
AMOUNT = "valor"
YEAR = "ano"
REPORT_YEARS = ("2010", "2011")
STATE_DIVISOR = 100_000


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def period_mean_investment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount per record over the years 2010 and 2011 (one row)."""
    return reports.period_mean(_records(spark, tables_dir), AMOUNT, YEAR, REPORT_YEARS, name="mean_valor")


def top_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of the municipality with the largest total over all years."""
    return reports.top_group(_records(spark, tables_dir), KEY, AMOUNT)


def bottom_municipalities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k municipalities with the smallest totals, smallest first."""
    return reports.ranked_groups(_records(spark, tables_dir), KEY, AMOUNT, k, descending=False)


def top_municipality_totals(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k municipalities with the largest totals, with those totals."""
    return reports.ranked_groups(
        _records(spark, tables_dir), KEY, AMOUNT, k, descending=True,
        total_name="total_investido", with_total=True,
    )


def municipality_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, record count and amount count for every municipality code."""
    return reports.group_totals(_records(spark, tables_dir), [KEY], AMOUNT, total_name="total_investido")


def municipality_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, record count and amount count per year label and municipality."""
    return reports.group_totals(_records(spark, tables_dir), [YEAR, KEY], AMOUNT, total_name="total_valor")


def investment_yearly_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total per municipality and calendar year, with the year before and the change, exact to cents.

    Records without a readable year or a municipality are left out. A year
    without records or amounts leaves the next one without a change.
    """
    usable = usable_records(_records(spark, tables_dir)).where("ok")
    totals = usable.groupBy(KEY, "year").agg(exact_sum_cents(AMOUNT).alias("total"))
    before = Window.partitionBy(KEY).orderBy("year").rangeBetween(-1, -1)
    previous = F.max("total").over(before)
    return totals.withColumn("previous", previous).select(
        KEY,
        "year",
        F.col("total").cast("double").alias("total_valor"),
        F.col("previous").cast("double").alias("previous_valor"),
        (F.col("total") - F.col("previous")).cast("double").alias("change_valor"),
    )


def yearly_investment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year label: record count, total and mean per record."""
    return reports.period_summary(_records(spark, tables_dir), AMOUNT, YEAR)


def yearly_top_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each non-null year label, the municipality with the largest total."""
    records = _records(spark, tables_dir).where(F.col(YEAR).isNotNull())
    return reports.top_per_group(records, YEAR, KEY, AMOUNT, total_name="total_investido")


def state_investment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per state, the state being the two leading digits of the code."""
    return reports.prefix_totals(_records(spark, tables_dir), KEY, AMOUNT, STATE_DIVISOR, "state_code")


def investment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole report in one row, from one scan of the records."""
    return reports.one_pass_report(_records(spark, tables_dir), KEY, AMOUNT, YEAR, REPORT_YEARS)


def approx_distinct_municipalities_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct municipalities per non-null year label."""
    records = _records(spark, tables_dir).where(F.col(YEAR).isNotNull())
    return sketches.distinct_estimate(records, [YEAR], KEY, "n_municipalities")


def approx_investment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the amount per year label."""
    records = _records(spark, tables_dir).where(F.col(YEAR).isNotNull())
    return sketches.quantiles(records, [YEAR], AMOUNT, {"p50": 0.5, "p90": 0.9}, count_name="n_amounts")


def usable_records(df: DataFrame) -> DataFrame:
    """Every record typed for use, with ``ok`` and the ``reason`` it cannot be used.

    ``year`` is the label with surrounding spaces removed when exactly four
    ASCII digits remain, else null. A record is ``ok`` when it has a year and
    a municipality; otherwise ``reason`` is ``bad_year`` (checked first) or
    ``no_municipality``. Amounts pass through, nulls included.
    """
    trimmed = F.btrim(F.col(YEAR), F.lit(" "))
    year = F.when(trimmed.rlike(r"\A[0-9]{4}\z"), trimmed.cast("int"))
    typed = df.select(year.alias("year"), F.col(KEY), F.col(AMOUNT))
    ok = F.col("year").isNotNull() & F.col(KEY).isNotNull()
    reason = F.when(F.col("year").isNull(), F.lit("bad_year")).when(F.col(KEY).isNull(), F.lit("no_municipality"))
    return typed.select("year", KEY, AMOUNT, ok.alias("ok"), reason.alias("reason"))


def clean_investments_job(spark: SparkSession, records: DataFrame, output_path: str) -> DataFrame:
    """Write usable records to ``output_path/ok=true`` and the quarantine to ``ok=false``.

    One partitioned write does both, so the records are read once; each
    quarantined row keeps its reason. Returns both tables read back, with
    ``ok`` restored from the folder names.
    """
    usable = usable_records(records)
    usable.write.mode("error").partitionBy("ok").parquet(output_path)
    back = spark.read.schema(usable.schema).parquet(output_path)
    return back.select("year", KEY, AMOUNT, F.col("ok").cast("boolean").alias("ok"), "reason")


def clean_investments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records with a readable year, split into clean rows and a quarantine."""
    folder = new_run_folder(spark, "clean_investments")
    return clean_investments_job(spark, _records(spark, tables_dir), folder)


def investments_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records written as multi-line JSON array documents and read back with an inferred schema.

    Columns come back as ``ano``, ``municipio_ibge``, ``valor``; a column that
    is null in every record is absent from the inferred schema and is
    restored as nulls of its declared type.
    """
    folder = new_run_folder(spark, "investments_json")
    json_files.write_json_array_documents(_records(spark, tables_dir), folder)
    back = json_files.read_json_document(spark, folder)
    return json_files.align_to_schema(back, INVESTMENTS)


def run_investment_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "json",
    multi_line: bool = True,
) -> DataFrame:
    """Report job: read the records with the declared schema, write the one-row report.

    ``input_format`` is ``json`` (a multi-line document by default, as the
    records are usually delivered) or ``parquet``. The schema is declared, so
    there is no inference pass, and the report reads the records once.
    ``output_path`` must not exist yet; the job never replaces a folder.
    """
    reader = spark.read.schema(INVESTMENTS).format(input_format)
    if input_format == "json":
        reader = reader.option("multiLine", multi_line)
    records = reader.load(input_path)
    report = reports.one_pass_report(records, KEY, AMOUNT, YEAR, REPORT_YEARS)
    report.coalesce(1).write.mode("error").parquet(output_path)
    return spark.read.parquet(output_path)


def investment_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every municipality in order of its total investment, with the sum and share of all investment reached so far."""
    found = reports.concentration(_records(spark, tables_dir), KEY, AMOUNT)
    return found.withColumnsRenamed({"total": "total_valor", "cumulative": "cumulative_valor", "share": "cumulative_share"})
