"""Cost reports: billed credits, their attribution to users, roles and
services by request share, compute metering and quota burn.

Money stays in decimals. Dollars are credits times ``dollars_per_credit``
(3.00 by default). Allocation aggregates requests first; the per-group totals are
sums of those counts joined back to them. Both sides share the shuffled
counts, so the log is scanned once, and no task has to hold a whole group.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.numeric import div_round, from_units, micros, pct, strict_long
from searchlens.functions.timecols import (add_months, add_years, date_lit, hour_start, month_start_date, ntz,
                                           to_date, to_datetime, week_start_date)
from searchlens.operators.parse import DEFAULT_AS_OF, time_window
from searchlens.operators.scalar import attach_scalar

DOLLARS_PER_CREDIT = 3.00
MONITOR_WAREHOUSE = "OBS_MONITOR_WH"
CREDIT = "decimal(38,6)"


RATE_SCALE = 10_000


def _usd(rate: float) -> Column:
    return F.lit(str(rate)).cast("decimal(10,4)")


def _rate_units(rate: float) -> Column:
    """Dollars per credit in whole ten-thousandths."""
    return F.lit(int(round(rate * RATE_SCALE))).cast("decimal(38,0)")


def _date_window(df: DataFrame, column: str, start, end) -> DataFrame:
    return df.filter((F.col(column) >= date_lit(start)) & (F.col(column) < date_lit(end)))


def service_costs(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The last year of billing rows with token counts read leniently."""
    end = to_date(to_datetime(as_of))
    start = to_date(add_years(to_datetime(as_of), -1))
    return (_date_window(billing, "usage_date", start, end)
            .select(F.col("usage_date").alias("cost_date"), "database_name", "schema_name", "service_name",
                    "consumption_type", F.col("credits").alias("actual_credits"),
                    F.col("model_name").alias("embedding_model"), strict_long(F.col("tokens")).alias("token_count")))


def with_total(counts: DataFrame, group: list[str], count_col: str, total_col: str) -> DataFrame:
    """Adds each group's sum of ``count_col``. The null-safe join leaves the
    counts unfiltered on both sides, so that Spark computes them once."""
    totals = counts.groupBy(*[F.col(c).alias(f"_t_{c}") for c in group]).agg(F.sum(count_col).alias(total_col))
    same = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in group]
    return counts.join(totals, same, "left").drop(*[f"_t_{c}" for c in group])


def allocate(counts: DataFrame, group: list[str], credits: DataFrame | None, count_col: str,
             total_col: str, pct_col: str, billed_col: str, share_col: str, usd_col: str,
             rate: float = DOLLARS_PER_CREDIT) -> DataFrame:
    """Split each group's credits over the rows of ``counts`` by request share.

    ``counts`` holds one row per allocation key with its request count;
    ``credits`` one row per ``group`` with ``_credits``. Unbilled groups keep
    NULL shares and 0 credits.
    """
    out = with_total(counts, group, count_col, total_col)
    if credits is not None:
        out = out.join(credits, group, "left")
    # Exact rounding: credits are whole millionths and the share is a ratio
    # of counts, so both roundings are integer divisions.
    share_micro = div_round(micros(F.col("_credits")) * F.col(count_col), F.col(total_col))
    usd_units = div_round(share_micro * _rate_units(rate), F.lit(100 * RATE_SCALE))
    return (out.withColumn(pct_col, pct(F.col(count_col), F.col(total_col)))
               .withColumn(billed_col, F.coalesce(F.col("_credits"), F.lit(0)).cast(CREDIT))
               .withColumn(share_col, from_units(share_micro, 6))
               .withColumn(usd_col, from_units(usd_units, 4))
               .drop("_credits"))


def _billing_window(billing: DataFrame, as_of, months: int) -> DataFrame:
    end = to_datetime(as_of)
    return _date_window(billing, "usage_date", to_date(add_months(end, -months)), to_date(end))


def cost_by_user(req: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                 rate: float = DOLLARS_PER_CREDIT) -> DataFrame:
    """Each service-day's billed credits split over users and roles by their
    share of that day's requests. Requests without a service are left out;
    credits of days without requests stay unallocated."""
    end = to_datetime(as_of)
    rows = time_window(req, "event_timestamp", add_months(end, -months), end).filter(F.col("service_name").isNotNull())
    counts = (rows.groupBy("user_name", "role_name", "service_name", F.to_date("event_timestamp").alias("usage_date"))
                  .agg(F.count(F.lit(1)).alias("request_count")))
    credits = (_billing_window(billing, as_of, months).groupBy("service_name", "usage_date")
               .agg(F.sum("credits").alias("_credits")))
    out = allocate(counts, ["service_name", "usage_date"], credits, "request_count", "total_daily_requests",
                   "pct_of_daily_traffic", "service_actual_credits", "attributed_credits_actual",
                   "attributed_cost_usd", rate)
    return out.select("user_name", "role_name", "service_name", "usage_date", "request_count", "total_daily_requests",
                      "pct_of_daily_traffic", "service_actual_credits", "attributed_credits_actual",
                      "attributed_cost_usd")


def chargeback_by_role(req: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                       rate: float = DOLLARS_PER_CREDIT) -> DataFrame:
    """Each service-week's billed credits split over roles by request share."""
    end = to_datetime(as_of)
    rows = time_window(req, "event_timestamp", add_months(end, -months), end).filter(F.col("service_name").isNotNull())
    counts = (rows.groupBy("role_name", "service_name",
                           week_start_date(F.to_date("event_timestamp")).alias("usage_week"))
                  .agg(F.count(F.lit(1)).alias("weekly_requests")))
    credits = (_billing_window(billing, as_of, months)
               .groupBy("service_name", week_start_date(F.col("usage_date")).alias("usage_week"))
               .agg(F.sum("credits").alias("_credits")))
    out = allocate(counts, ["service_name", "usage_week"], credits, "weekly_requests", "total_weekly_requests",
                   "pct_of_weekly_traffic", "service_actual_weekly_credits", "attributed_credits_actual",
                   "attributed_cost_usd", rate)
    return out.select("role_name", "service_name", "usage_week", "weekly_requests", "total_weekly_requests",
                      "pct_of_weekly_traffic", "service_actual_weekly_credits", "attributed_credits_actual",
                      "attributed_cost_usd")


def cost_by_service(req: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF,
                    rate: float = DOLLARS_PER_CREDIT, current_month_only: bool = False) -> DataFrame:
    """Monthly requests, users, credits by type, dollars, tokens and credits
    per request per service; months present on either side are kept.
    ``current_month_only`` keeps the month of the last day before ``as_of``."""
    end = to_datetime(as_of)
    start = to_date(add_years(end, -1))
    rows = (req.filter((F.col("event_timestamp") >= date_lit(start).cast("timestamp_ntz"))
                       & (F.col("event_timestamp") < ntz(end)))
               .filter(F.col("service_name").isNotNull()))
    usage = (rows.groupBy("service_name", month_start_date(F.to_date("event_timestamp")).alias("usage_month"))
                 .agg(F.count(F.lit(1)).alias("monthly_requests"), F.count_distinct("user_name").alias("unique_users")))
    kind = F.col("consumption_type")
    cr = F.col("credits")
    billed = (_date_window(billing, "usage_date", start, to_date(end))
              .groupBy("service_name", month_start_date(F.col("usage_date")).alias("usage_month"))
              .agg(F.sum(F.when(kind == "SERVING", cr)).alias("_serving"),
                   F.sum(F.when(kind == "EMBED_TEXT_TOKENS", cr)).alias("_embed"),
                   F.sum(F.when(kind == "BATCH", cr)).alias("_batch"), F.sum(cr).alias("_total"),
                   F.sum(strict_long(F.col("tokens"))).alias("_tokens")))
    joined = usage.join(billed, ["service_name", "usage_month"], "full")
    if current_month_only:
        last_day = to_date(end - timedelta(microseconds=1))
        joined = joined.filter(F.col("usage_month") == date_lit(last_day.replace(day=1)))
    zero = F.lit(0).cast(CREDIT)
    total = F.coalesce(F.col("_total").cast(CREDIT), zero)
    requests = F.coalesce(F.col("monthly_requests"), F.lit(0).cast("long"))
    per_request = F.when(requests > 0, div_round(micros(total) * 100, requests).cast("double") / 1e8)
    return joined.select(
        "service_name", "usage_month", requests.alias("monthly_requests"),
        F.coalesce(F.col("unique_users"), F.lit(0).cast("long")).alias("unique_users"),
        F.coalesce(F.col("_serving").cast(CREDIT), zero).alias("serving_credits"),
        F.coalesce(F.col("_embed").cast(CREDIT), zero).alias("embedding_credits"),
        F.coalesce(F.col("_batch").cast(CREDIT), zero).alias("batch_credits"),
        total.alias("total_actual_credits"),
        F.round(total * _usd(rate), 2).cast(CREDIT).alias("total_cost_usd"),
        F.coalesce(F.col("_tokens"), F.lit(0).cast("long")).alias("total_tokens_consumed"),
        per_request.alias("actual_credit_per_request"))


def serving_costs(serving: DataFrame, as_of=DEFAULT_AS_OF, rate: float = DOLLARS_PER_CREDIT) -> DataFrame:
    """The last month of hourly serving credits with dollars."""
    end = to_datetime(as_of)
    rows = time_window(serving, "start_time", add_months(end, -1), end)
    return rows.select("start_time", "end_time", "service_name", "database_name", "schema_name",
                       F.col("credits").alias("serving_credits"),
                       F.round(F.col("credits") * _usd(rate), 4).cast(CREDIT).alias("serving_cost_usd"),
                       "service_id")


def warehouse_price(pricing: DataFrame, default: float = DOLLARS_PER_CREDIT) -> DataFrame:
    """One row: dollars per compute credit, from the open-ended
    WAREHOUSE_CREDIT_RATE price (latest start wins) times 1000, else ``default``."""
    rate = (pricing.filter((F.col("service_type") == "WAREHOUSE_CREDIT_RATE") & F.col("effective_to").isNull())
                   .agg(F.max_by("credit_per_req", "effective_from").alias("_rate")))
    return rate.select(F.coalesce(F.col("_rate") * 1000, F.lit(default)).alias("_price"))


def compute_costs(metering: DataFrame, pricing: DataFrame, as_of=DEFAULT_AS_OF,
                  warehouse: str = MONITOR_WAREHOUSE) -> DataFrame:
    """Daily credits and dollars of one warehouse over the last month."""
    end = to_datetime(as_of)
    rows = time_window(metering, "start_time", add_months(end, -1), end).filter(F.col("warehouse_name") == warehouse)
    daily = (rows.groupBy(F.to_date("start_time").alias("usage_date"), "warehouse_name")
                 .agg(F.sum("credits_used").cast(CREDIT).alias("total_credits")))
    out = attach_scalar(daily, warehouse_price(pricing))
    return out.select("usage_date", "warehouse_name", "total_credits",
                      (F.col("total_credits").cast("double") * F.col("_price")).alias("estimated_cost_usd"))


def compute_cost_attribution(req: DataFrame, metering: DataFrame, as_of=DEFAULT_AS_OF,
                             warehouse: str = MONITOR_WAREHOUSE, rate: float = DOLLARS_PER_CREDIT) -> DataFrame:
    """Each metered hour's compute credits split over service, user and role
    by request share; hours without metering drop out."""
    end = to_datetime(as_of)
    start = add_months(end, -1)
    rows = time_window(req, "event_timestamp", start, end)
    counts = (rows.groupBy(hour_start(F.col("event_timestamp")).alias("hour_bucket"), "service_name", "user_name",
                           "role_name").agg(F.count(F.lit(1)).alias("request_count")))
    hourly = (time_window(metering, "start_time", start, end).filter(F.col("warehouse_name") == warehouse)
              .groupBy(hour_start(F.col("start_time")).alias("_metered")).agg(F.sum("credits_used").alias("_credits")))
    out = with_total(counts, ["hour_bucket"], "request_count", "_total").join(
        hourly, F.col("hour_bucket").eqNullSafe(F.col("_metered")))
    cm = micros(F.col("_credits"))
    n, total = F.col("request_count"), F.col("_total")
    cost_units = div_round(cm * _rate_units(rate) * n, total * (100 * RATE_SCALE))
    return out.select(
        "hour_bucket", "service_name", "user_name", "role_name", "request_count",
        from_units(cost_units, 4).alias("attributed_cost_usd"),
        from_units(div_round(cm * n, total), 6).alias("attributed_credits"))


def cost_showback(user_costs: DataFrame) -> DataFrame:
    """Monthly requests, attributed credits and dollars per role (team)."""
    return (user_costs.groupBy(F.col("role_name").alias("team_identifier"),
                               month_start_date(F.col("usage_date")).alias("billing_month"))
                      .agg(F.sum("request_count").alias("total_requests"),
                           F.sum("attributed_credits_actual").cast(CREDIT).alias("total_credits"),
                           F.sum("attributed_cost_usd").cast(CREDIT).alias("total_cost_usd")))


def cost_leaderboard(attribution: DataFrame, k: int = 50) -> DataFrame:
    """The k costliest service, user and role triples by attributed dollars."""
    per = (attribution.groupBy("service_name", "user_name", "role_name")
                      .agg(F.sum("attributed_cost_usd").cast(CREDIT).alias("total_cost_usd"),
                           F.sum("attributed_credits").cast(CREDIT).alias("total_credits"),
                           F.sum("request_count").alias("total_requests")))
    return (per.orderBy(F.desc("total_cost_usd"), F.asc_nulls_last("service_name"), F.asc_nulls_last("user_name"),
                        F.asc_nulls_last("role_name"))
               .limit(k))


def leaderboard_role_totals(board: DataFrame) -> DataFrame:
    """Dollars per role over the leaderboard rows."""
    return board.groupBy("role_name").agg(F.sum("total_cost_usd").cast(CREDIT).alias("total_cost_usd"))


# The two credit quotas of the monitoring warehouse: name, monthly quota,
# notify thresholds (percent) and the suspend threshold (percent).
BUDGETS = [
    ("monthly_500", 500.0, [75, 90], 100),
    ("monthly_50", 50.0, [80], 100),
]


def _budget_literal(budgets) -> Column:
    """The quota list as one literal array column."""
    return F.array(*[
        F.struct(F.lit(name).alias("budget_name"), F.lit(float(quota)).alias("quota"),
                 F.array(*([F.struct(F.lit(p).alias("pct"), F.lit("NOTIFY").alias("action")) for p in notify]
                           + [F.struct(F.lit(suspend).alias("pct"), F.lit("SUSPEND").alias("action"))]))
                  .alias("triggers"))
        for name, quota, notify, suspend in budgets])


def budget_burn(metering: DataFrame, warehouse: str = MONITOR_WAREHOUSE, budgets=BUDGETS) -> DataFrame:
    """Monthly credits of a warehouse against each quota, with the highest
    trigger reached (the largest trigger percent not above the exact
    percent). Reports only; nothing is enforced."""
    monthly = (metering.filter(F.col("warehouse_name") == warehouse)
                       .groupBy(month_start_date(F.to_date("start_time")).alias("usage_month"))
                       .agg(F.sum("credits_used").cast(CREDIT).alias("month_credits")))
    per_budget = monthly.select("usage_month", "month_credits", F.explode(_budget_literal(budgets)).alias("_b"))
    # Percent = credits * 100 / quota, compared and rounded in exact integers.
    used = micros(F.col("month_credits")) * 100
    quota = micros(F.col("_b.quota"))
    reached = F.array_max(F.filter(F.col("_b.triggers"),
                                   lambda t: t["pct"].cast("decimal(38,0)") * F.col("_quota") <= F.col("_used")))
    return (per_budget.withColumn("_used", used).withColumn("_quota", quota)
                      .withColumn("_hit", reached)
                      .select(F.col("_b.budget_name").alias("budget_name"), "usage_month", "month_credits",
                              (div_round(F.col("_used") * 100, F.col("_quota")).cast("double") / 100)
                               .alias("pct_of_quota"),
                              F.col("_hit.pct").alias("highest_trigger_pct"),
                              F.col("_hit.action").alias("trigger_action")))
