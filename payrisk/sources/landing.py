"""Landing CSV export files: parsing, re-deliveries, audit and incremental loads.

Each landed file arrives as rows of text lines. A line is parsed entirely with
JVM-side expressions: the line is split by RFC 4180 quoting, and every numeric
field must match a strict pattern before it is converted. Lines that do not parse
go to quarantine with a reason.

A file can be delivered again under the same name; the delivery with the
latest ``landed_at`` (ties: larger ``delivery_id``) is current and replaces
the rows of earlier ones. ``land_deliveries`` upserts deliveries by file into a stored
table, so that incremental runs and streams can land them in any order, any number of
times, and always end with the same rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.columns import text_to_double, text_to_long
from payrisk.schema import RAW_COLUMNS, RAW_SCHEMA
from payrisk.sources.sinks import checkpointed, read_stored, write_table

# Stands between fields while a line is split. Where a line holds one of these two
# characters itself, it is written as the second with a letter after it.
_BETWEEN, _ESCAPE = "\x01", "\x02"

INTEGER_FIELDS = ("step", "isFraud", "isFlaggedFraud")
MONEY_FIELDS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")

LANDED_COLUMNS = ("delivery_id", "line_number", *[f.name for f in RAW_SCHEMA.fields])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def by_line(lines: DataFrame) -> DataFrame:
    """Lines dealt out by delivery and number: copies of a line meet, and a large delivery spreads over all tasks."""
    return lines.repartition("delivery_id", "line_number")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (delivery_id, line_number).

    Rows stored twice are exact copies, so a plain ``distinct`` removes them where they are.
    """
    return by_line(lines).distinct()


def clean_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def holds_data() -> Column:
    """True for lines other than the header (line 1) and empty ones."""
    return (F.col("line_number") != 1) & (clean_text(F.col("line")) != F.lit(""))


def data_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines other than the header (line 1) and empty lines, with ``text``."""
    return distinct_lines(lines).where(holds_data()).withColumn("text", clean_text(F.col("line")))


def split_fields(text: Column) -> Column:
    """The unquoted fields of a well-formed line; NULL when the quoting is malformed.

    Splits at quotes first: every second part is quoted, and only commas outside
    quotes separate fields. No pattern repeats a group, so a line may have any
    length and any number of fields.
    """
    escaped = F.replace(F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE + "b")), F.lit(_BETWEEN), F.lit(_ESCAPE + "a"))
    return F.get(F.transform(F.array(F.split(escaped, '"')), _fields_of_parts), 0)


def _fields_of_parts(parts: Column) -> Column:
    last = F.size(parts) - 1

    def joins(part: Column, i: Column) -> Column:
        # An unquoted part touches a quote only with a comma; an empty one between quotes is an escaped quote.
        after_quote = (i == 0) | part.startswith(",") | (part == "")
        before_quote = (i == last) | part.endswith(",") | (part == "")
        return (i % 2 == 1) | (after_quote & before_quote)

    def plain(part: Column, i: Column) -> Column:
        escaped_quote = (part == "") & (i > 0) & (i < last)
        return F.when(i % 2 == 1, part).when(escaped_quote, '"').otherwise(F.replace(part, F.lit(","), F.lit(_BETWEEN)))

    fields = F.transform(
        F.split(F.array_join(F.transform(parts, plain), ""), _BETWEEN),
        lambda f: F.replace(F.replace(f, F.lit(_ESCAPE + "a"), F.lit(_BETWEEN)), F.lit(_ESCAPE + "b"), F.lit(_ESCAPE)),
    )
    return F.when((last % 2 == 0) & F.forall(F.transform(parts, joins), lambda ok: ok), fields)


def _typed_fields(fields: Column) -> Column:
    """The 11 typed raw values and ``reason`` (NULL when the line parses) from split fields."""
    values: list[Column] = []
    problems: list[Column] = [
        F.when(fields.isNull(), F.lit("malformed quoting")),
        F.when(
            F.size(fields) != len(RAW_SCHEMA.fields),
            F.concat(F.lit("expected 11 fields, got "), F.size(fields).cast("string")),
        ),
    ]
    for i, field in enumerate(RAW_SCHEMA.fields):
        # Missing fields read as NULL; the count check above rejects those lines.
        text = F.get(fields, i)
        present = text.isNotNull() & (text != F.lit(""))
        if field.name in INTEGER_FIELDS:
            converted = text_to_long(text)
        elif field.name in MONEY_FIELDS:
            converted = text_to_double(text)
        else:
            converted = text
        values.append(F.when(present, converted).alias(field.name))
        if field.name in INTEGER_FIELDS or field.name in MONEY_FIELDS:
            problems.append(F.when(present & converted.isNull(), F.lit(f"{field.name} is not a number")))
    return F.struct(*values, F.coalesce(*problems).alias("reason"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into the 11 typed raw columns plus ``reason`` (NULL when it parses).

    Input needs ``delivery_id``, ``line_number`` and ``text``; other columns are kept.
    The fields are split once and bound to a lambda variable, so every value
    and the reason read the same split; a filter on ``reason`` pushed below
    this projection repeats the parse once, not once per field.
    """
    split_once = F.transform(F.array(split_fields(F.col("text"))), _typed_fields)
    parsed = lines.withColumn("_parsed", F.get(split_once, 0))
    return parsed.select(*lines.columns, "_parsed.*")


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """All data lines of the landed files with their parse outcome.

    Columns: delivery_id, file_name, landed_at, line_number, line, the 11 raw
    columns, and ``reason`` (NULL for a line that parses).
    """
    return parse_lines(data_lines(lines)).drop("text")


def parsed_rows(parsed: DataFrame) -> DataFrame:
    """Lines that parse, as landed payment rows."""
    return parsed.where(F.col("reason").isNull()).select(*LANDED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Lines that do not parse, with the line text and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())


def read_payment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lines of CSV export files, parsed like landed ones, without header and empty lines.

    Columns: file_name, line, the 11 raw columns, and ``reason`` (NULL for a line that
    parses). A header other than the raw column names in order does not parse.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
    text = clean_text(F.regexp_replace("line", "^\ufeff", ""))
    return parse_lines(lines.withColumn("text", text).where(~text.isin("", ",".join(RAW_COLUMNS)))).drop("text")


def land_csv(spark: SparkSession, src: str, dest: str, quarantine: str) -> DataFrame:
    """Load CSV export files as the raw table at ``dest``; lines that do not parse go to ``quarantine``.

    Both tables are replaced. Returns the stored raw table.
    """
    parsed = checkpointed(read_payment_csv(spark, src))
    write_table(parsed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason"), quarantine)
    return write_table(parsed.where(F.col("reason").isNull()).select(*RAW_COLUMNS), dest)


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """The current delivery of each file: latest ``landed_at``, ties to the larger id.

    Input is one or more rows per delivery with file_name, landed_at and delivery_id;
    the result is one row per file_name with its current ``delivery_id``.
    """
    latest = deliveries.groupBy("file_name").agg(
        F.max(F.struct("landed_at", "delivery_id")).alias("latest")
    )
    return latest.select("file_name", F.col("latest.delivery_id").alias("delivery_id"))


def first_and_current(lines: DataFrame) -> DataFrame:
    """The first and the current delivery of each file, as ``delivery_id`` with ``is_first`` and ``is_current``."""
    versions = delivery_manifest(lines).groupBy("file_name").agg(
        F.min(F.struct("landed_at", "delivery_id"))["delivery_id"].alias("first"),
        F.max(F.struct("landed_at", "delivery_id"))["delivery_id"].alias("current"),
    )
    each = versions.withColumn("delivery_id", F.explode(F.array_distinct(F.array("first", "current"))))
    return each.select(
        "delivery_id",
        (F.col("delivery_id") == F.col("first")).alias("is_first"),
        (F.col("delivery_id") == F.col("current")).alias("is_current"),
    )


def delivery_manifest(lines: DataFrame) -> DataFrame:
    """One row per delivery: delivery_id, file_name, landed_at (shared by all its lines)."""
    return lines.select("delivery_id", "file_name", "landed_at").distinct()


def apply_redeliveries(lines: DataFrame) -> DataFrame:
    """Parsed rows of each file's current delivery only; superseded rows are absent."""
    parsed = parse_payment_lines(lines)
    current = current_deliveries(delivery_manifest(lines)).select("delivery_id")
    return parsed_rows(parsed.join(current, "delivery_id", "left_semi"))


def landed_vs_loaded(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per elapsed hour: rows landed from export files against rows in the loaded raw table.

    ``landed`` is the current landed rows (one per line of each file's latest
    delivery); both sides are counted per hour first, so the full outer join
    is between two small tables. A NULL hour is its own row.
    """
    per_landed = landed.groupBy("step").agg(F.count(F.lit(1)).alias("landed_rows"))
    per_loaded = raw.groupBy("step").agg(F.count(F.lit(1)).alias("loaded_rows"))
    joined = per_landed.join(per_loaded, per_landed["step"].eqNullSafe(per_loaded["step"]), "full")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0))
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0))
    return joined.select(
        F.coalesce(per_landed["step"], per_loaded["step"]).alias("step"),
        landed_rows.cast("long").alias("landed_rows"),
        loaded_rows.cast("long").alias("loaded_rows"),
        (landed_rows - loaded_rows).cast("long").alias("difference"),
    )


def step_text_cast(lines: DataFrame) -> DataFrame:
    """Each data line's text before the first comma, and that text as a 64-bit integer or NULL."""
    step_text = F.substring_index(F.col("text"), ",", 1)
    return data_lines(lines).select(
        "delivery_id",
        "line_number",
        step_text.alias("step_text"),
        text_to_long(step_text).alias("step"),
    )


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Per delivery: lines received, parsed and rejected, loader repeats, and supersession."""
    # Copies are equal rows and a delivery's lines share file and landing time,
    # so grouping on all of them keeps one row per line and stays a hash aggregate.
    per_line = by_line(lines).groupBy("delivery_id", "file_name", "landed_at", "line_number", "line").agg(
        F.count(F.lit(1)).alias("copies")
    )
    text = clean_text(F.col("line"))
    is_data = (F.col("line_number") != 1) & (text != F.lit(""))
    outcome = parse_lines(per_line.withColumn("text", text))
    per_delivery = outcome.groupBy("delivery_id", "file_name", "landed_at").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & F.col("reason").isNull()).alias("parsed_lines"),
        F.count_if(is_data & F.col("reason").isNotNull()).alias("rejected_lines"),
        F.max(F.col("copies") > 1).alias("stored_twice"),
    )
    current = current_deliveries(per_delivery).withColumnRenamed("delivery_id", "current_id")
    return per_delivery.join(current, "file_name").select(
        "delivery_id",
        "file_name",
        "landed_at",
        "data_lines",
        "parsed_lines",
        "rejected_lines",
        "stored_twice",
        (F.col("current_id") != F.col("delivery_id")).alias("superseded"),
    )


#: Lines of one file that a task writes; larger files are spread over several.
LINES_AT_ONCE = 1_000_000

STORED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("is_data", T.BooleanType()),
        *[T.StructField(f.name, f.dataType) for f in RAW_SCHEMA.fields],
        T.StructField("reason", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)


def stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parsed lines of the landed table at ``path``, which holds the current delivery of each file."""
    return read_stored(spark, path, STORED_LINES_SCHEMA)


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Payment rows of the landed table at ``path``."""
    return stored_lines(spark, path).where("is_data AND reason IS NULL").select(*LANDED_COLUMNS)


def landed_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of the landed table at ``path`` that do not parse, with reasons."""
    return stored_lines(spark, path).where("is_data AND reason IS NOT NULL").select(*QUARANTINE_SCHEMA.fieldNames())


def land_deliveries(lines: DataFrame, path: str) -> None:
    """Upsert deliveries by file into the landed table at ``path``.

    The table has one partition for each file. Files that ``lines`` names are written anew
    with their latest delivery, stored or arriving, so rows of superseded deliveries are
    gone; all other files are left alone. A delivery may land in parts, late or repeatedly:
    each of its lines is stored once.
    """
    spark = lines.sparkSession
    arrived = lines.select("file_name").distinct()
    stored = stored_lines(spark, path).join(arrived, "file_name", "left_semi")
    versions = stored.select("file_name", "landed_at", "delivery_id").unionByName(lines.select("file_name", "landed_at", "delivery_id"))
    current = current_deliveries(versions)
    fresh = distinct_lines(lines.join(current, ["file_name", "delivery_id"], "left_semi"))
    fresh = parse_lines(fresh.withColumn("is_data", holds_data()).withColumn("text", clean_text(F.col("line"))))
    key = ["file_name", "delivery_id", "line_number"]
    kept = stored.join(current, ["file_name", "delivery_id"], "left_semi").join(fresh.select(*key), key, "left_anti")
    rows = kept.select(*STORED_LINES_SCHEMA.fieldNames()).unionByName(fresh.select(*STORED_LINES_SCHEMA.fieldNames()))
    part = F.call_function("div", F.col("line_number"), F.lit(LINES_AT_ONCE))
    rows.repartition("file_name", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)


def pending_lines(lines: DataFrame, path: str) -> DataFrame:
    """Lines of deliveries newer than their file's stored one, and late lines of the stored ones."""
    stored = stored_lines(lines.sparkSession, path)
    latest = stored.groupBy("file_name").agg(F.max(F.struct("landed_at", "delivery_id")).alias("latest"))
    compared = lines.join(latest, "file_name", "left").withColumn("own", F.struct("landed_at", "delivery_id"))
    new = compared.where("latest IS NULL OR own > latest")
    late = compared.where("own = latest").join(stored.select("delivery_id", "line_number"), ["delivery_id", "line_number"], "left_anti")
    return new.select(*lines.columns).unionByName(late.select(*lines.columns))


def land_next(lines: DataFrame, path: str, window_hours: int | None = None) -> bool:
    """Land pending deliveries in ``landed_at`` order; False when none is pending.

    With ``window_hours`` a run takes only the deliveries that landed within that many hours
    of the earliest pending one, so a backlog is worked off in several bounded runs. The
    landed table itself says what has landed: after a stop, the next run goes on from there.
    """
    pending = pending_lines(lines, path)
    earliest = pending.agg(F.min("landed_at")).first()[0]
    if earliest is None:
        return False
    if window_hours is not None:
        pending = pending.where(F.col("landed_at") < F.lit(earliest + timedelta(hours=window_hours)))
    land_deliveries(pending, path)
    return True


# DuckDB SQL stating the expected result for landing, over the view payment_file_lines.
def _typed_field_sql(i: int, name: str) -> str:
    f = f"fields[{i + 1}]"
    if name in INTEGER_FIELDS:
        conv = f"case when regexp_full_match({f}, ' *[+-]?[0-9]+ *') then try_cast(trim({f}) as bigint) end"
    elif name in MONEY_FIELDS:
        conv = (
            f"case when regexp_full_match({f}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')"
            f" then try_cast(trim({f}) as double) end"
        )
    else:
        conv = f
    return f"case when {f} <> '' then {conv} end"


def _field_ok_sql(i: int, name: str) -> str:
    f = f"fields[{i + 1}]"
    return f"({f} = '' or ({_typed_field_sql(i, name)}) is not null)"


_NUMERIC_CHECKS = " and ".join(
    _field_ok_sql(i, fld.name)
    for i, fld in enumerate(RAW_SCHEMA.fields)
    if fld.name in INTEGER_FIELDS or fld.name in MONEY_FIELDS
)

PARSED_LINES_SQL = f"""
with d as (
  select distinct delivery_id, line_number, file_name, landed_at, line from payment_file_lines
), t as (
  select *, regexp_replace(line, '\\r$', '') as text from d
), f as (
  select *,
         case when regexp_full_match(',' || text, '(,("([^"]|"")*"|[^,"]*))+')
              then list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                                  lambda x: case when starts_with(x, '"')
                                                 then replace(substring(x, 2, length(x) - 2), '""', '"')
                                                 else x end)
         end as fields
  from t where line_number <> 1 and text <> ''
)
select delivery_id, file_name, landed_at, line_number, line,
       {", ".join(f"{_typed_field_sql(i, fld.name)} as {fld.name}" for i, fld in enumerate(RAW_SCHEMA.fields))},
       fields is not null and len(fields) = 11 and {_NUMERIC_CHECKS} as parses
from f
"""

LAND_PAYMENT_FILES_SQL = f"""
select {", ".join(LANDED_COLUMNS)} from ({PARSED_LINES_SQL}) p where parses
"""

APPLY_FILE_REDELIVERIES_SQL = f"""
with cur as (
  select delivery_id from (
    select delivery_id, row_number() over (partition by file_name order by landed_at desc, delivery_id desc) as rn
    from (select distinct delivery_id, file_name, landed_at from payment_file_lines) x) y
  where rn = 1)
select {", ".join(LANDED_COLUMNS)} from ({PARSED_LINES_SQL}) p
where parses and delivery_id in (select delivery_id from cur)
"""

DELIVERY_AUDIT_SQL = f"""
with cur as (
  select file_name, delivery_id as current_id from (
    select file_name, delivery_id,
           row_number() over (partition by file_name order by landed_at desc, delivery_id desc) as rn
    from (select distinct delivery_id, file_name, landed_at from payment_file_lines) x) y
  where rn = 1),
dl as (select delivery_id, any_value(file_name) as file_name, any_value(landed_at) as landed_at,
              count(*) > count(distinct line_number) as stored_twice
       from payment_file_lines group by delivery_id),
pl as (select delivery_id, count(*) as data_lines, count(*) filter (where parses) as parsed_lines,
              count(*) filter (where not parses) as rejected_lines
       from ({PARSED_LINES_SQL}) p group by delivery_id)
select dl.delivery_id, dl.file_name, dl.landed_at,
       coalesce(pl.data_lines, 0)::bigint as data_lines, coalesce(pl.parsed_lines, 0)::bigint as parsed_lines,
       coalesce(pl.rejected_lines, 0)::bigint as rejected_lines, dl.stored_twice,
       cur.current_id <> dl.delivery_id as superseded
from dl left join pl on dl.delivery_id = pl.delivery_id join cur on dl.file_name = cur.file_name
"""

FACT_OF_FILES_SQL = f"""
select *, risk_score >= 2 as is_suspicious from (
  select *, flag_zero_dest_balance + flag_origin_emptied + flag_large_amount as risk_score from (
    select delivery_id, line_number, file_name, landed_at, step as step_hour, nameOrig as origin_account,
           type as transaction_type, nameDest as dest_account, amount,
           newbalanceOrig + amount - oldbalanceOrg as error_balance_orig,
           oldbalanceDest + amount - newbalanceDest as error_balance_dest,
           coalesce(oldbalanceDest = 0 and newbalanceDest = 0, false)::bigint as flag_zero_dest_balance,
           coalesce(newbalanceOrig = 0 and amount > 0, false)::bigint as flag_origin_emptied,
           (amount >= 200000)::bigint as flag_large_amount, isFraud as is_fraud
    from ({PARSED_LINES_SQL}) p
    where parses and type in ('TRANSFER', 'CASH_OUT') and amount is not null and nameOrig is not null
      and (isFraud is null or isFraud in (0, 1))) f) s
"""

_LATEST_SQL = "(landed_at, delivery_id) = max((landed_at, delivery_id)) over (partition by file_name)"
_EARLIEST_SQL = "(landed_at, delivery_id) = min((landed_at, delivery_id)) over (partition by file_name)"
_VERSIONS_SQL = f"""
select delivery_id, {_EARLIEST_SQL} as is_first, {_LATEST_SQL} as is_current
from (select distinct delivery_id, file_name, landed_at from payment_file_lines) d
"""

MARTS_FROM_FILES_SQL = f"""
select delivery_id, line_number, step_hour, origin_account, transaction_type, dest_account, amount,
       error_balance_orig, error_balance_dest, risk_score, flag_zero_dest_balance, flag_origin_emptied,
       flag_large_amount, is_suspicious, is_fraud
from ({FACT_OF_FILES_SQL}) f join ({_VERSIONS_SQL}) v using (delivery_id) where is_current
"""

RESTATED_FIGURES_SQL = f"""
select cast(trunc((step_hour - 1) / 24) as bigint) + 1 as day_number,
       count(*) filter (where is_first) as first_txns,
       count(*) filter (where is_current) as current_txns,
       count(*) filter (where is_first and is_fraud = 1) as first_frauds,
       count(*) filter (where is_current and is_fraud = 1) as current_frauds,
       count(*) filter (where is_first and is_suspicious) as first_flagged,
       count(*) filter (where is_current and is_suspicious) as current_flagged,
       coalesce(sum(amount) filter (where is_first and is_fraud = 1), 0) as first_fraud_amount,
       coalesce(sum(amount) filter (where is_current and is_fraud = 1), 0) as current_fraud_amount
from ({FACT_OF_FILES_SQL}) f join ({_VERSIONS_SQL}) v using (delivery_id) where is_first or is_current
group by 1
"""

STEP_TEXT_CAST_SQL = """
with d as (select distinct delivery_id, line_number, line from payment_file_lines),
t as (select delivery_id, line_number, regexp_replace(line, '\\r$', '') as text from d)
select delivery_id, line_number, split_part(text, ',', 1) as step_text,
       case when regexp_full_match(split_part(text, ',', 1), ' *[+-]?[0-9]+ *')
            then try_cast(trim(split_part(text, ',', 1)) as bigint) end as step
from t where line_number <> 1 and text <> ''
"""

LANDED_VS_LOADED_SQL = f"""
with l as (select step, count(*) as n from ({APPLY_FILE_REDELIVERIES_SQL}) x group by step),
r as (select step, count(*) as n from raw_transactions group by step)
select coalesce(l.step, r.step) as step, coalesce(l.n, 0)::bigint as landed_rows,
       coalesce(r.n, 0)::bigint as loaded_rows, (coalesce(l.n, 0) - coalesce(r.n, 0))::bigint as difference
from l full outer join r on l.step is not distinct from r.step
"""
