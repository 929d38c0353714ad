"""Trip preparation: renames, calendar parts, codes, keys, batches, months.

Every transform is a projection or a filter, so Catalyst prunes the columns a
later step does not need and pushes the filters into the Parquet scan.
"""

from __future__ import annotations

import re
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.names import clean_names
from spokewise.functions.time import weekday
from spokewise.operators.ranking import join_start_station

# Trip columns renamed to the job's names; the same map serves both layouts.
TRIP_RENAMES = {
    "started_at": "start_time",
    "ended_at": "stop_time",
    "starttime": "start_time",
    "stoptime": "stop_time",
    "end_station_id": "stop_station_id",
    "end_station_name": "stop_station_name",
    "end_station_latitude": "stop_station_latitude",
    "end_station_longitude": "stop_station_longitude",
}

# Old-layout gender codes and their words.
GENDER_WORDS = {0: "unknown", 1: "male", 2: "female"}

# An archive of another system than the main one has the system's name before its
# month. Six digits are a month only if they end in 01 to 12 and stand alone.
MAIN_SYSTEM = "main"
_ARCHIVE = r"^(?:(.+?)[-_. ]?)?(?<!\d)(\d{4})(0[1-9]|1[0-2])(?!\d)"
_MONTH = re.compile(r"^(\d{4})-(\d{2})$")


def rename_trips(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename the mapped columns that are present; absent ones are ignored."""
    mapping = TRIP_RENAMES if mapping is None else mapping
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def calendar_parts(df: DataFrame, start: str = "started_at", stop: str = "ended_at") -> DataFrame:
    """Add hour 0-23, day of month and weekday (Monday 0) of both times, as ints."""
    cols = {}
    for prefix, ts in (("start", start), ("stop", stop)):
        cols[f"{prefix}_hour"] = F.hour(ts).cast("int")
        cols[f"{prefix}_day"] = F.dayofmonth(ts).cast("int")
        cols[f"{prefix}_weekday"] = weekday(ts)
    return df.withColumns(cols)


def decode_gender(code: Column) -> Column:
    """0, 1, 2 to words; any other value its decimal text; null stays null."""
    out = F.when(code.isNull(), F.lit(None).cast("string"))
    for value, word in GENDER_WORDS.items():
        out = out.when(code == value, F.lit(word))
    return out.otherwise(code.cast("string"))


def recode_values(df: DataFrame, columns: tuple[str, ...] = ("gender",)) -> DataFrame:
    """Decode gender codes in the named columns only."""
    return df.withColumns({c: decode_gender(F.col(c)) for c in columns if c in df.columns})


def normalize_keys(df: DataFrame, columns: tuple[str, ...] = ("start_station_id", "end_station_id")) -> DataFrame:
    """Numeric station ids as decimal text; null stays null."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns if c in df.columns})


def new_batch_id() -> str:
    return str(uuid.uuid4())


def tag_batch(df: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Stamp every row with one load id (not a row id)."""
    return df.withColumn("uuid", F.lit(batch_id or new_batch_id()))


def archive_system(archive: Column) -> Column:
    name = F.regexp_extract(archive, _ARCHIVE, 1)
    return F.when(name != "", name).otherwise(F.lit(MAIN_SYSTEM))


def archive_month(archive: Column) -> Column:
    """First day of the month YYYYMM in an archive's name; null if there is none."""
    year = F.regexp_extract(archive, _ARCHIVE, 2)
    month = F.regexp_extract(archive, _ARCHIVE, 3)
    return F.when(year != "", F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def archive_yyyymm(archive: Column) -> Column:
    """The archive month as the integer YYYYMM, whatever the system prefix."""
    ym = F.concat(F.regexp_extract(archive, _ARCHIVE, 2), F.regexp_extract(archive, _ARCHIVE, 3))
    return F.when(ym != "", ym.cast("int"))


def parse_month(text: str) -> date:
    m = _MONTH.match(text)
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"month {text!r} is not YYYY-MM")
    return date(int(m.group(1)), int(m.group(2)), 1)


def _next_month(d: date) -> date:
    return date(d.year + d.month // 12, d.month % 12 + 1, 1)


def month_range_scan(trips: DataFrame, first: str = "2022-01", last: str = "2022-02",
                     system: str = "main", archive_col: str = "archive") -> DataFrame:
    """Trips of the archive months ``first``..``last`` (inclusive) of one system.

    Adds ``system`` and ``source_month``. Rows are chosen by archive month, so
    a late trip comes with its archive. The archive-name range is also stated
    as a plain string range, which the Parquet reader can use to skip row
    groups; the exact month test follows.
    """
    lo, hi = parse_month(first), parse_month(last)
    if hi < lo:
        raise ValueError(f"month range {first}..{last} is reversed")
    archive = F.col(archive_col)
    if system == MAIN_SYSTEM:
        coarse = (archive >= f"{lo:%Y%m}") & (archive < f"{_next_month(hi):%Y%m}")
    else:
        coarse = archive.startswith(system)
    month = archive_month(archive)
    return (trips.where(coarse)
            .withColumn("system", archive_system(archive))
            .withColumn("source_month", month)
            .where((F.col("system") == system)
                   & F.col("source_month").between(F.lit(lo), F.lit(hi))))


def dedupe_trips(trips: DataFrame, archive_col: str = "archive") -> DataFrame:
    """One row per ride id, from the archive with the latest month.

    A sort aggregation keeps the greatest (month, row) per ride id, so
    repeated rows collapse map-side before the shuffle. Rows still tied are
    equal in every column.
    """
    cols = trips.columns
    best = F.max(F.struct(archive_yyyymm(F.col(archive_col)).alias("_month"),
                          *[F.col(c) for c in cols]))
    return (trips.groupBy("ride_id").agg(best.alias("_best"))
            .select(*[F.col(f"_best.{c}").alias(c) for c in cols]))


def union_months(rides: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current and old layout stacked by column name; missing columns null."""
    legacy = normalize_keys(legacy)
    return rides.unionByName(legacy, allowMissingColumns=True)


LEGACY_PREPARED = ["start_time", "stop_time", "start_station_id", "stop_station_id", "bikeid",
                   "usertype", "birth_year", "gender", "start_hour", "start_weekday", "archive"]


def prepare_legacy(legacy: DataFrame) -> DataFrame:
    """Old-layout trips in the job's layout: cleaned names, renames, decoded
    gender, text station ids and calendar parts of the start time."""
    df = rename_trips(normalize_keys(clean_names(legacy)))
    df = recode_values(df)
    df = df.withColumns({"start_hour": F.hour("start_time").cast("int"),
                         "start_weekday": weekday("start_time")})
    return df.select(*LEGACY_PREPARED)


def prepared_trips(rides: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Renamed trips with calendar parts and the load id."""
    return tag_batch(rename_trips(calendar_parts(rides)), batch_id)


ENRICHED_COLUMNS = [
    "ride_id", "rideable_type", "start_time", "stop_time", "start_lat", "start_lng",
    "end_lat", "end_lng", "member_casual", "uuid", "start_hour", "start_day", "start_weekday",
    "stop_hour", "stop_day", "stop_weekday", "start_station_name", "start_station_id",
    "start_short_name", "stop_station_name", "stop_station_id", "stop_short_name",
]


def enriched_trips(prepared: DataFrame, keys: DataFrame) -> DataFrame:
    """Prepared trips with start and stop short names matched to current stations."""
    df = join_start_station(prepared, keys, "start_station_id", "start_short_name")
    df = join_start_station(df, keys, "stop_station_id", "stop_short_name")
    return df.select(*ENRICHED_COLUMNS)


def trip_times(trips: DataFrame, keys: DataFrame) -> DataFrame:
    """``start_short_name, stop_short_name, trips, median_seconds`` over trips between current stations.

    The median is exact. Trips of equal length are counted first, so a busy pair
    of stations reaches its window as one row per length.
    """
    ends = trips.where(F.col("ended_at") >= F.col("started_at"))
    ends = join_start_station(ends, keys, "start_station_id", "start_short_name")
    ends = join_start_station(ends, keys, "end_station_id", "stop_short_name")
    took = F.col("ended_at") - F.col("started_at")
    seconds = sum((F.extract(F.lit(unit), took) * length for unit, length in
                   (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60))), F.extract(F.lit("SECOND"), took))
    pair = ["start_short_name", "stop_short_name"]
    lengths = ends.dropna(subset=pair).groupBy(*pair, seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*pair).orderBy("seconds"))
    total = F.sum("n").over(Window.partitionBy(*pair))
    placed = lengths.withColumns({"upto": upto, "total": total})

    def holds(place: Column) -> Column:
        return ((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)).cast("int")

    middle = holds(F.floor((F.col("total") + 1) / 2)) + holds(F.floor(F.col("total") / 2) + 1)
    return placed.groupBy(*pair).agg(F.sum("n").alias("trips"),
                                     (F.sum(F.col("seconds") * middle).cast("double") / 2).alias("median_seconds"))


def quality_report(trips: DataFrame, keys: DataFrame) -> DataFrame:
    """Per archive: its trips, and how many are repeated, re-issued, late or unusable."""
    rows = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("n"))
    rows = join_start_station(rows, keys, "start_station_id", "known_start")
    rows = join_start_station(rows, keys, "end_station_id", "known_end")

    def having(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    no_start, no_end = F.col("start_station_id").isNull(), F.col("end_station_id").isNull()
    month = archive_month(F.col("archive"))
    report = rows.groupBy("archive").agg(
        F.sum("n").alias("trips"), F.sum(F.col("n") - 1).alias("repeated"),
        F.when(F.max(month).isNotNull(), having(F.trunc("started_at", "month") < month)).alias("late"),
        having(no_start).alias("no_start"), having(no_end).alias("no_end"),
        having(~no_start & F.col("known_start").isNull()).alias("unknown_start"),
        having(~no_end & F.col("known_end").isNull()).alias("unknown_end"),
        having(F.col("ended_at") < F.col("started_at")).alias("backwards"))
    # A ride id has at most one row per archive here.
    ids = trips.where("ride_id is not null").groupBy("ride_id", "archive").agg(F.count(F.lit(1)).alias("n"))
    twice = ids.groupBy("ride_id").agg(F.collect_list(F.struct("archive", "n")).alias("places")).where(F.size("places") > 1)
    reissued = twice.select(F.explode("places").alias("p")).groupBy(F.col("p.archive").alias("_archive")).agg(
        F.sum("p.n").alias("reissued"))
    return report.join(reissued, F.col("archive").eqNullSafe(F.col("_archive")), "left").select(
        "archive", "trips", "repeated", F.coalesce("reissued", F.lit(0)).alias("reissued"), "late", "no_start",
        "no_end", "unknown_start", "unknown_end", "backwards")


def select_archives(rows: DataFrame, archive_col: str, first: str | None = None, last: str | None = None,
                    system: str | None = None) -> DataFrame:
    """Rows of the archive months ``first``..``last`` of a system; whatever is None does not limit."""
    month, bounds = archive_month(F.col(archive_col)), [text and parse_month(text) for text in (first, last)]
    if all(bounds) and bounds[1] < bounds[0]:
        raise ValueError(f"month range {first}..{last} is reversed")
    if first:
        rows = rows.where(month >= F.lit(bounds[0]))
    if last:
        rows = rows.where(month <= F.lit(bounds[1]))
    return rows if system is None else rows.where(archive_system(F.col(archive_col)) == system)
