"""How well searches are served: empty results, clicks, rephrased queries, response times.

All functions take staged logs.  Queries are compared by ``normalized_query``: letter case and
spacing do not matter, accents and Unicode forms do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.ranges import stored_ranges, top_by_dense_rank

MONITORING_VISIT = "7d3f0a52-96c1-4b0e-8f5a-0c0ffee00001"
WHITE_SPACE = r"\p{IsWhite_Space}+"


def normalized_query(query: Column) -> Column:
    """Lower case, with one space for each run of Unicode white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(query), WHITE_SPACE, " "))


def zero_result_queries(searches: DataFrame, n: int = 10) -> DataFrame:
    """Per week (its Monday), the ``n`` highest ranks of queries without results, by distinct
    searches; ties are kept."""
    counts = (
        searches.where(F.col("numberOfResults") == 0)
        .select(F.to_date(F.date_trunc("week", "datetime")).alias("week"),
                normalized_query(F.col("queryExpression")).alias("query"), "id")
        .where(F.col("query") != "")
        .groupBy("week", "query").agg(F.countDistinct("id").alias("searches"))
    )
    return top_by_dense_rank(counts, "searches", n, within=("week",)).select("week", "query", "searches", "rnk")


def _click_quality(searches: DataFrame, clicks: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: distinct ``searches`` (by ``id``), how many were clicked, the click rate and
    the mean of 1 / best click rank, where a search without a ranked click adds 0."""
    best = clicks.where(F.col("searchId").isNotNull()).groupBy(F.col("searchId").alias("clicked_id")).agg(
        F.min(F.when(F.col("clickRank") >= 1, F.col("clickRank"))).alias("best_rank"))
    found = searches.select(*keys, "id").distinct().join(best, F.col("id") == F.col("clicked_id"), "left")
    count = F.count(F.lit(1))
    return found.groupBy(*keys).agg(
        count.alias("searches"), F.count("clicked_id").alias("clicked_searches"),
        (F.count("clicked_id") / count).alias("click_rate"),
        (F.sum(F.coalesce(1 / F.col("best_rank"), F.lit(0.0))) / count).alias("mean_reciprocal_rank"),
    )


def search_quality_by_query(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Searches, click rate and mean reciprocal rank of each query; repeated rows change nothing."""
    queries = searches.select(normalized_query(F.col("queryExpression")).alias("query"), "id")
    return _click_quality(queries.where(F.col("query") != ""), clicks, ["query"])


def split_test_results(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click rate with its standard error, and mean reciprocal rank, of each version of each split
    test.  A search seen with two versions counts for both; repeated rows change nothing."""
    tested = searches.where(F.col("splitTestRunName").isNotNull() & F.col("splitTestRunVersion").isNotNull())
    tested = tested.select(F.col("splitTestRunName").alias("split_test"),
                           F.col("splitTestRunVersion").alias("version"), "id")
    rate = F.col("click_rate")
    return _click_quality(tested, clicks, ["split_test", "version"]).select(
        "split_test", "version", "searches", "clicked_searches", "click_rate",
        F.sqrt(rate * (1 - rate) / F.col("searches")).alias("click_rate_error"), "mean_reciprocal_rank")


def search_latency_by_day(searches: DataFrame) -> DataFrame:
    """Per date and query pipeline: searches, measured ones and exact percentiles of their times.

    A percentile is the smallest measured time that enough of them do not exceed.  Equal times
    are counted first, so a busy day is as many rows as it has different times.
    """
    group = ["date", "query_pipeline"]
    time = F.col("responseTimeMs")
    counts = searches.groupBy(
        F.to_date("datetime").alias("date"), F.col("queryPipeline").alias("query_pipeline"),
        F.when(time >= 0, time).alias("ms"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    measured = F.when(F.col("ms").isNotNull(), F.col("rows")).otherwise(0)
    up_to_here = Window.partitionBy(*group).orderBy("ms")
    counts = counts.withColumn("up_to", F.sum(measured).over(up_to_here)).withColumn(
        "measured", F.sum(measured).over(Window.partitionBy(*group)))

    def percentile(share: int) -> Column:
        enough = F.col("up_to") * 100 >= F.col("measured") * share
        return F.min(F.when(enough, F.col("ms"))).alias(f"p{share}_ms")

    return counts.groupBy(*group).agg(
        F.sum("rows").alias("searches"), F.max("measured").alias("measured"),
        percentile(50), percentile(95), percentile(99))


def bot_traffic_share(events: DataFrame, bot_visit: str = MONITORING_VISIT) -> DataFrame:
    """Per date and kind of event: those of the monitoring visit, all others, and its share.

    ``events`` are those of visits, with ``visit, datetime, event_type``; no order is needed.
    """
    is_bot = F.col("visit") == bot_visit
    return events.groupBy(F.to_date("datetime").alias("date"), "event_type").agg(
        F.count_if(is_bot).alias("bot_events"), F.count_if(~is_bot).alias("human_events"),
        (F.count_if(is_bot) / F.count(F.lit(1))).alias("bot_share"))


def query_reformulations(searches: DataFrame, clicks: DataFrame, ranges: int | None = None) -> DataFrame:
    """How often a query without a click is directly followed by another in its visit, and how
    often that one is clicked.

    Searches of a visit are ordered by time, id and query; equal ones count once.  A visit of any
    size is spread over tasks: the last search of each range is paired with the first of the next.
    """
    rows = searches.where(F.col("visitId") != "").select(
        F.col("visitId").alias("visit"), "datetime", "id", normalized_query(F.col("queryExpression")).alias("query"))
    clicked = clicks.where(F.col("searchId").isNotNull()).select(F.col("searchId").alias("clicked_id")).distinct()
    rows = rows.where(F.col("query") != "").distinct().join(clicked, F.col("id") == F.col("clicked_id"), "left").select(
        "visit", F.struct("datetime", "id", "query", F.col("clicked_id").isNotNull().alias("clicked")).alias("search"))
    stored = stored_ranges(rows, [F.col("visit"), F.col("search")], ranges)

    in_range = Window.partitionBy("range", "visit").orderBy("search")
    firsts = stored.groupBy("range", "visit").agg(F.min("search").alias("first"))
    borders = firsts.select("range", "visit", F.lead("first").over(
        Window.partitionBy("visit").orderBy("range")).alias("beyond"))
    pairs = stored.withColumn("next", F.lead("search").over(in_range))
    within = pairs.where(F.col("next").isNotNull()).select("search", "next")
    across = pairs.where(F.col("next").isNull()).join(borders, ["range", "visit"]).select(
        "search", F.col("beyond").alias("next"))
    return within.unionByName(across).where(
        ~F.col("search.clicked") & (F.col("search.query") != F.col("next.query"))
    ).groupBy(F.col("search.query").alias("query"), F.col("next.query").alias("next_query")).agg(
        F.count(F.lit(1)).alias("times"), F.count_if("next.clicked").alias("next_clicked"))


def attribute_anonymous_events(
    searches: DataFrame, clicks: DataFrame, custom_events: DataFrame, ranges: int | None = None,
) -> DataFrame:
    """Every event without a user, with the user last known for its visitor at that time.

    Missing and empty ids count alike.  Of several users known at the latest time the smallest
    is taken; users seen only later never count.  The events of a visitor are spread over tasks,
    and the last known user is carried from one range of them to the next.
    """
    logs = [("search", "id", searches), ("click", "clickId", clicks), ("custom_event", "customEventId", custom_events)]
    parts = [log.select(
        F.lit(kind).alias("event_type"), F.col(id_column).alias("event_id"), "datetime",
        F.col("visitorId").alias("visitor_id"), F.nullif("userId", F.lit("")).alias("user"),
    ) for kind, id_column, log in logs]
    events = parts[0].unionByName(parts[1]).unionByName(parts[2])
    unknown_visitor = F.coalesce(F.col("visitor_id"), F.lit("")) == ""
    columns = ["event_type", "event_id", "datetime", "visitor_id"]
    lost = events.where(unknown_visitor & F.col("user").isNull()).select(*columns, F.col("user").alias("user_id"))

    # At one time, the smallest user comes last of the known ones and before the unknown.
    in_time = [F.col("datetime"), F.desc_nulls_last("user")]
    stored = stored_ranges(events.where(~unknown_visitor), [F.col("visitor_id"), *in_time], ranges)
    to_here = Window.partitionBy("range", "visitor_id").orderBy(*in_time).rowsBetween(Window.unboundedPreceding, 0)
    local = stored.withColumn("known", F.last("user", ignorenulls=True).over(to_here)).where(F.col("user").isNull())
    moments = stored.where(F.col("user").isNotNull()).groupBy("range", "visitor_id", "datetime").agg(
        F.min("user").alias("user"))
    last_users = moments.groupBy("range", "visitor_id").agg(F.max_by("user", "datetime").alias("last_user"))
    # One row for each visitor and range; those without a known user pass on what came before.
    spans = stored.select("range", "visitor_id").distinct().join(last_users, ["range", "visitor_id"], "left")
    earlier = Window.partitionBy("visitor_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("range", "visitor_id", F.last("last_user", ignorenulls=True).over(earlier).alias("carried"))
    found = local.join(carried.where(F.col("carried").isNotNull()), ["range", "visitor_id"], "left")
    return found.select(*columns, F.coalesce("known", "carried").alias("user_id")).unionByName(lost)
