"""Daily new and active devices, per app and over all apps, from archive rows.

Input rows are ``imei, app_id, pt`` with a missing app counted as app ``0``. Texts compare exactly:
case and spaces matter and an empty imei is a device. Only distinct rows matter, so duplicates change
nothing. A day's history is every row dated before it, with no lower bound; rows without a day are in
no history and on no day.

Set differences are computed as first-seen days: a device (and app) is new on day D exactly when its
earliest day is D. One scan with a map-side ``min`` replaces the anti join of day against history.
Days are aggregated as dates, whose fixed-width buffers let Spark hash-aggregate instead of sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.labels import default_app
from adtally.functions.sketches import DEFAULT_LG_K, device_sketch, distinct_estimate, union_estimate
from adtally.functions.times import shift_day


def _day(col: str = "pt"):
    return F.col(col).try_cast("date")


def _text(col):
    return F.date_format(col, "yyyy-MM-dd")


def user_rows(archive: DataFrame) -> DataFrame:
    """The three columns the user reports read, with a missing app as app ``0``."""
    return archive.select("imei", default_app(F.col("app_id")).alias("app_id"), "pt")


def _pairs_through(rows: DataFrame, day: str) -> DataFrame:
    """First and last day of every (app, device) pair seen on or before ``day``; a null device is one pair."""
    return rows.where(F.col("pt") <= F.lit(day)).groupBy("app_id", "imei").agg(
        F.min(_day()).alias("first_day"), F.max(_day()).alias("last_day"),
    )


def new_device_pairs(rows: DataFrame, day: str) -> DataFrame:
    """Distinct (device, app) pairs on ``day`` never seen before; a null device matches a null device."""
    pairs = _pairs_through(rows, day)
    return pairs.where(F.col("first_day") == F.lit(day).cast("date")).select("imei", "app_id")


def new_devices(rows: DataFrame, day: str) -> DataFrame:
    """Distinct devices on ``day`` never seen before in any app, a null device included."""
    firsts = rows.where(F.col("pt") <= F.lit(day)).groupBy("imei").agg(F.min(_day()).alias("first_day"))
    return firsts.where(F.col("first_day") == F.lit(day).cast("date")).select("imei")


def pairs_through(rows: DataFrame, day: str) -> DataFrame:
    """First and last day (as dates) of every (app, device) pair up to ``day``: what both reports read."""
    return _pairs_through(rows, day)


def app_day_report(rows: DataFrame, day: str, pairs: DataFrame | None = None) -> DataFrame:
    """New and active devices per app on ``day``, from one pass over the history.

    Every app with rows on the day gets a row. ``new_user_count`` is null for an app without a new
    pair and 0 when its only new pair has a null device. ``pairs`` reuses :func:`pairs_through`.
    """
    on_day = F.lit(day).cast("date")
    pairs = (pairs if pairs is not None else _pairs_through(rows, day)).where(F.col("last_day") == on_day)
    is_new = F.col("first_day") == on_day
    per_app = pairs.groupBy("app_id").agg(
        F.count(F.when(is_new, F.col("imei"))).alias("_new"),
        F.max(is_new).alias("_has_new"),
        F.count("imei").alias("active_user_count"),
    )
    return per_app.select(
        "app_id",
        F.when(F.col("_has_new"), F.col("_new")).alias("new_user_count"),
        "active_user_count",
        F.lit(day).alias("pt"),
    )


def new_users_by_app(rows: DataFrame, day: str) -> DataFrame:
    """Devices new to each app on ``day``; apps without a new pair get no row."""
    report = app_day_report(rows, day)
    return report.where(F.col("new_user_count").isNotNull()).select("app_id", "new_user_count", "pt")


def active_users_by_app(rows: DataFrame, day: str) -> DataFrame:
    """Distinct devices per app on ``day``; reads only that day."""
    today = rows.where(F.col("pt") == F.lit(day))
    return today.groupBy("app_id").agg(F.count_distinct("imei").alias("active_user_count")).select(
        "app_id", "active_user_count", F.lit(day).alias("pt"),
    )


def day_report(rows: DataFrame, day: str, pairs: DataFrame | None = None) -> DataFrame:
    """One row: devices new on ``day`` in any app, and devices active on it; 0 when there are none.

    With ``pairs`` from :func:`pairs_through`, the devices are folded from the pairs instead of the rows.
    """
    on_day = F.lit(day).cast("date")
    if pairs is not None:
        firsts = pairs.groupBy("imei").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    else:
        firsts = rows.where(F.col("pt") <= F.lit(day)).groupBy("imei").agg(
            F.min(_day()).alias("first_day"), F.max(_day()).alias("last_day"),
        )
    return firsts.agg(
        F.count(F.when(F.col("first_day") == on_day, F.col("imei"))).alias("new_user_count"),
        F.count(F.when(F.col("last_day") == on_day, F.col("imei"))).alias("active_user_count"),
    ).select("new_user_count", "active_user_count", F.lit(day).alias("pt"))


def new_users(rows: DataFrame, day: str) -> DataFrame:
    """One row: distinct devices on ``day`` with no earlier row in any app."""
    return day_report(rows, day).select("new_user_count", "pt")


def active_users(rows: DataFrame, day: str) -> DataFrame:
    """One row: distinct devices on ``day`` over all apps; reads only that day."""
    today = rows.where(F.col("pt") == F.lit(day))
    return today.agg(F.count_distinct("imei").alias("active_user_count")).select(
        "active_user_count", F.lit(day).alias("pt"),
    )


def _with_first_day(daily: DataFrame, by) -> DataFrame:
    """Distinct dated rows with the first day of their group."""
    return daily.withColumn("first_pt", F.min("pt").over(Window.partitionBy(*by)))


def app_history(rows: DataFrame) -> DataFrame:
    """The per-app report of every archived day at once: one row per app and day with rows.

    ``new_user_count`` is null for an app without a new pair on the day.
    """
    daily = rows.where(F.col("pt").isNotNull()).select("app_id", "imei", "pt").distinct()
    marked = _with_first_day(daily, ("app_id", "imei"))
    is_new = F.col("pt") == F.col("first_pt")
    per_day = marked.groupBy("app_id", "pt").agg(
        F.count(F.when(is_new, F.col("imei"))).alias("_new"),
        F.max(is_new).alias("_has_new"),
        F.count("imei").alias("active_user_count"),
    )
    return per_day.select(
        "app_id", "pt", F.when(F.col("_has_new"), F.col("_new")).alias("new_user_count"), "active_user_count",
    )


def day_history(rows: DataFrame) -> DataFrame:
    """The overall report of every archived day at once: one row per day."""
    daily = rows.where(F.col("pt").isNotNull()).select("imei", "pt").distinct()
    marked = _with_first_day(daily, ("imei",))
    return marked.groupBy("pt").agg(
        F.count(F.when(F.col("pt") == F.col("first_pt"), F.col("imei"))).alias("new_user_count"),
        F.count("imei").alias("active_user_count"),
    )


def pair_history(rows: DataFrame) -> DataFrame:
    """First day, last day and active days of every (device, app) pair with a day; a null device is one pair."""
    dated = rows.where(F.col("pt").isNotNull())
    summary = dated.groupBy("imei", "app_id").agg(
        F.min(_day()).alias("_first"),
        F.max(_day()).alias("_last"),
        F.count_distinct("pt").alias("active_days"),
    )
    return summary.select("imei", "app_id", _text("_first").alias("first_pt"), _text("_last").alias("last_pt"),
                          "active_days")


def first_seen(rows: DataFrame) -> DataFrame:
    """First day, last day and active days of every (device, app) pair with a device and a day."""
    return pair_history(rows.where(F.col("imei").isNotNull()))


def _pair_match(left: str, right: str):
    """Equal app and equal device between two aliased sides, a null device matching a null device."""
    return (F.col(f"{left}.app_id") == F.col(f"{right}.app_id")) & F.col(f"{left}.imei").eqNullSafe(F.col(f"{right}.imei"))


def extend_first_seen(table: DataFrame, later_rows: DataFrame, keep_null_devices: bool = False) -> DataFrame:
    """A first-seen table or pair history extended by rows of days after every day it already holds.

    Only the new rows are read: earliest days stay, latest days and active-day counts move on. With
    ``keep_null_devices`` the null device is kept as a pair of its own, as the report history needs.
    """
    old = table.alias("o")
    new = (pair_history(later_rows) if keep_null_devices else first_seen(later_rows)).alias("n")
    joined = old.join(new, _pair_match("o", "n"), how="full_outer")
    return joined.select(
        F.coalesce("o.imei", "n.imei").alias("imei"),
        F.coalesce("o.app_id", "n.app_id").alias("app_id"),
        F.coalesce("o.first_pt", "n.first_pt").alias("first_pt"),
        F.coalesce("n.last_pt", "o.last_pt").alias("last_pt"),
        (F.coalesce("o.active_days", F.lit(0)) + F.coalesce("n.active_days", F.lit(0))).cast("bigint")
        .alias("active_days"),
    )


def device_key(imei: str = "imei"):
    """A device as text that is never null, so that joins and bucketing treat a null device as one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(imei)), F.lit(""))


def reports_from_history(history: DataFrame, rows: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """The per-app and overall reports of ``day`` from the pairs of earlier days and the day's rows.

    ``history`` names devices by :func:`device_key` in ``device``, or else by ``imei``. Only the report
    day's rows are shuffled if it is bucketed by ``device``. The results equal :func:`app_day_report` and
    :func:`day_report`.
    """
    if "device" not in history.columns:
        history = history.withColumn("device", device_key())
    today = rows.where(F.col("pt") == F.lit(day)).select("app_id", device_key().alias("device")).distinct()
    known = history.groupBy("device").agg(F.collect_set("app_id").alias("apps"))
    marked = today.join(known, on="device", how="left").select(
        "app_id", "device", F.col("apps").isNull().alias("new_device"),
        F.coalesce(~F.array_contains("apps", F.col("app_id")), F.lit(True)).alias("new_pair"),
    )
    real = F.col("device") != ""
    apps = marked.groupBy("app_id").agg(
        F.when(F.bool_or("new_pair"), F.count_if(real & F.col("new_pair"))).alias("new_user_count"),
        F.count_if(real).alias("active_user_count"),
    ).withColumn("pt", F.lit(day))
    overall = marked.where(real).select("device", "new_device").distinct().agg(
        F.count_if("new_device").alias("new_user_count"), F.count(F.lit(1)).alias("active_user_count"),
    ).withColumn("pt", F.lit(day))
    return apps, overall


def earlier_pairs(rows: DataFrame, history: DataFrame) -> DataFrame:
    """What rows add to a history of first days: pairs it lacks or knows from a later day only.

    Returns ``device, app_id, first_pt``. Rows without a day add nothing. Only the rows are shuffled if the
    history is bucketed by ``device``.
    """
    firsts = rows.where(F.col("pt").isNotNull()).groupBy(device_key().alias("device"), "app_id").agg(
        F.min("pt").alias("first_pt"))
    known = history.groupBy("device").agg(F.collect_set(F.struct("app_id", "first_pt")).alias("known"))
    covered = F.exists("known", lambda k: (k["app_id"] == F.col("app_id")) & (k["first_pt"] <= F.col("first_pt")))
    return firsts.join(known, on="device", how="left").where(~F.coalesce(covered, F.lit(False))).drop("known")


def rolling_active(rows: DataFrame, days: int = 7) -> DataFrame:
    """Distinct devices active in the ``days`` days ending on each archived day.

    Each active day of a device covers the days up to its next one, ``days`` at most, so no device
    covers a day twice. A device then counts one more where a cover starts and one less after its end.
    """
    dated = rows.where(F.col("pt").isNotNull())
    device_days = dated.where(F.col("imei").isNotNull()).select("imei", F.to_date("pt").alias("day")).distinct()
    next_day = F.lead("day").over(Window.partitionBy("imei").orderBy("day"))
    covers = device_days.select("day", F.least(F.date_add("day", days), next_day).alias("after"))
    steps = covers.select(F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("step")), F.struct(F.col("after").alias("day"), F.lit(-1).alias("step")),
    )))
    archived = dated.select(F.to_date("pt").alias("day")).distinct().select("day", F.lit(0).alias("step"), F.lit(1).alias("archived"))
    per_day = steps.withColumn("archived", F.lit(0)).unionByName(archived).groupBy("day").agg(
        F.sum("step").alias("step"), F.max("archived").alias("archived"))
    # One row per calendar day is left to run over.
    running = per_day.withColumn("active_7d", F.sum("step").over(Window.orderBy("day")).cast("bigint"))
    return running.where("archived = 1").select(F.date_format("day", "yyyy-MM-dd").alias("pt"), "active_7d")


def retention(rows: DataFrame, last_day: str | None) -> DataFrame:
    """Per archived day: devices new that day, and how many of them return 1 and 7 days later.

    A return count is null when its day lies after ``last_day``, the latest archived day.
    """
    dated = rows.where(F.col("pt").isNotNull())
    archived_days = dated.select("pt").distinct()
    device_days = dated.where(F.col("imei").isNotNull()).select("imei", "pt").distinct()
    marked = _with_first_day(device_days, ("imei",))
    offset = F.datediff(F.to_date("pt"), F.to_date("first_pt"))
    cohorts = marked.groupBy(F.col("first_pt").alias("pt")).agg(
        F.count(F.when(offset == 0, F.col("imei"))).alias("_new"),
        F.count(F.when(offset == 1, F.col("imei"))).alias("_d1"),
        F.count(F.when(offset == 7, F.col("imei"))).alias("_d7"),
    )
    joined = archived_days.join(cohorts, on="pt", how="left")

    def returned(col: str, ahead: int):
        within = shift_day(F.col("pt"), ahead) <= F.lit(last_day)
        return F.when(within, F.coalesce(col, F.lit(0))).cast("bigint")

    return joined.select(
        "pt",
        F.coalesce("_new", F.lit(0)).cast("bigint").alias("new_user_count"),
        returned("_d1", 1).alias("returned_d1"),
        returned("_d7", 7).alias("returned_d7"),
    )


def multi_app(rows: DataFrame) -> DataFrame:
    """Per archived day: distinct devices, and those active in two or more apps that day."""
    dated = rows.where(F.col("pt").isNotNull())
    per_device = dated.groupBy("pt", "imei").agg(F.count_distinct("app_id").alias("_apps"))
    return per_device.groupBy("pt").agg(
        F.count("imei").alias("devices"),
        F.count(F.when(F.col("_apps") >= 2, F.col("imei"))).alias("multi_app"),
    )


def approx_active_by_app(rows: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct devices per app and archived day, from HyperLogLog sketches."""
    dated = rows.where(F.col("pt").isNotNull())
    return dated.groupBy("app_id", "pt").agg(distinct_estimate(F.col("imei"), lg_k).alias("active_devices_est"))


def report_violations(app_report: DataFrame, day_report_rows: DataFrame) -> DataFrame:
    """Rows of the published user reports that break the reports' own laws.

    ``new_above_active``: both measures set and more new than active devices. ``overall_above_app_sum``:
    a day's overall active count above the sum of that day's per-app active counts, when the day has
    per-app rows.
    """
    new_above = F.col("new_user_count") > F.col("active_user_count")
    app_rows = app_report.where(new_above).select(
        F.lit("app").alias("report"), "app_id", "pt", F.lit("new_above_active").alias("rule"),
    )
    day_rows = day_report_rows.where(new_above).select(
        F.lit("day").alias("report"), F.lit(None).cast("string").alias("app_id"), "pt",
        F.lit("new_above_active").alias("rule"),
    )
    sums = app_report.groupBy("pt").agg(F.coalesce(F.sum("active_user_count"), F.lit(0)).alias("_app_sum"))
    above_sum = day_report_rows.join(sums, on="pt", how="inner").where(
        F.col("active_user_count") > F.col("_app_sum")
    ).select(
        F.lit("day").alias("report"), F.lit(None).cast("string").alias("app_id"), "pt",
        F.lit("overall_above_app_sum").alias("rule"),
    )
    return app_rows.unionByName(day_rows).unionByName(above_sum)


def daily_sketches(rows: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One mergeable device sketch per app and archived day, small enough to keep as a table."""
    dated = rows.where(F.col("pt").isNotNull())
    return dated.groupBy("app_id", "pt").agg(device_sketch(F.col("imei"), lg_k).alias("devices"))


def rolling_active_by_app_estimate(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimated distinct devices per app over the ``days`` days ending on each day the app has rows.

    Each daily sketch is offered to the windows it falls in and unioned there, so no device row is
    read again; a window's estimate covers only the days it holds.
    """
    offered = sketches.select("app_id", "devices", "pt", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"))
    spread = offered.select(
        "app_id", "devices", F.date_format(F.date_add(F.to_date("pt"), F.col("_k")), "yyyy-MM-dd").alias("pt"),
    )
    present = sketches.select("app_id", "pt")
    windows = spread.join(present, on=["app_id", "pt"], how="left_semi")
    return windows.groupBy("app_id", "pt").agg(union_estimate(F.col("devices")).alias("active_7d_est"))
