"""Checks of what the forecasts take for granted and of what drives them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statecast.functions import periods as P
from statecast.functions import states as S
from statecast.operators import horizon as horizon_ops, markov, value as value_ops
from statecast.operators.boosted import spread_for_scoring
from statecast.operators.evaluation import clipped_neg_log, forecast_scores
from statecast.operators.next_state import NextStateModel
from statecast.settings import K


def return_curve(panel: DataFrame) -> DataFrame:
    """Of the pauses between purchases that reach each length in months, the share that ends then, and of all pauses
    the share still open after it."""
    w = Window.partitionBy("entity_id").orderBy("period_start")
    pauses = panel.filter(F.col("state_code") == 0).select("period_start", F.lead("period_start").over(w).alias("back"))
    latest = panel.agg(F.max("period_start")).first()[0]
    until = F.coalesce("back", F.lit(latest).cast("date"))
    lengths = (
        pauses.withColumn("months", P.periods_between(until, F.col("period_start"), "M").cast("int"))
        .groupBy("months")
        .agg(F.count(F.lit(1)).alias("ended"), F.count("back").alias("returned"))
    )
    # From here on there is one row for each length, of which the calendar allows few.
    every = lengths.agg(F.max("months").alias("last")).filter("last > 0").select(F.explode(F.sequence(F.lit(1), "last")).alias("months"))
    on, longer = Window.orderBy("months"), Window.orderBy("months").rowsBetween(0, Window.unboundedFollowing)
    share = F.col("returned") / F.col("at_risk")
    return (
        every.join(lengths, "months", "left")
        .select("months", F.sum("ended").over(longer).alias("at_risk"), F.coalesce("returned", F.lit(0)).alias("returned"))
        .withColumn("return_share", share)
        .withColumn("still_away", F.product(1 - F.col("return_share")).over(on))
    )


def assumption_test(panel: DataFrame) -> DataFrame:
    """Likelihood-ratio test, for each state, of whether moves from it differ between months, countries, recencies or
    previous states. ``gain`` is what knowing the group adds to the log-likelihood of a move."""
    w = Window.partitionBy("entity_id").orderBy("period_start")
    moves = panel.withColumn("previous_state", F.lag("state_code").over(w)).filter("is_train")
    names = {"month": "period_start", "country": "country", "recency": "recency", "previous_state": "previous_state"}
    groups = F.array(*[F.struct(F.lit(k).alias("grouping"), F.col(c).cast("string").alias("group")) for k, c in names.items()])
    cells = (
        moves.select("state_code", "next_state_code", F.inline(groups))
        .filter("grouping != 'previous_state' or group is not null")
        .groupBy("grouping", F.col("state_code").alias("from_state"), "group", "next_state_code")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    key = ["grouping", "from_state"]
    total = lambda *more: F.sum("c").over(Window.partitionBy(*key, *more))
    cells = cells.withColumns({"n": total(), "a": total("group"), "b": total("next_state_code")})
    found = cells.groupBy(*key).agg(
        F.first("n").alias("n"),
        # A null group counts too.
        F.count_distinct(F.struct("group")).alias("groups"),
        F.count_distinct("next_state_code").alias("outcomes"),
        (2 * F.sum(F.col("c") * F.log(F.col("c") * F.col("n") / F.col("a") / F.col("b")))).alias("statistic"),
    )
    spark = panel.sparkSession
    grid = spark.createDataFrame([(g, k) for g in names for k in range(K)], "grouping string, from_state int")
    n = F.coalesce("n", F.lit(0)).cast("long")
    statistic = F.greatest(F.coalesce("statistic", F.lit(0.0)), F.lit(0.0))
    return grid.join(found, key, "left").select(
        *key,
        n.alias("n"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("groups", "outcomes")),
        statistic.alias("statistic"),
        F.when(n > 0, (F.col("groups") - 1) * (F.col("outcomes") - 1)).otherwise(0).cast("long").alias("freedom"),
        F.when(n > 0, statistic / (2 * n)).alias("gain"),
    )


def probability_band(p: Column) -> Column:
    """0 to 9 for tenths of probability; 1 belongs to the last."""
    return reduce(lambda a, b: a + b, [(p >= F.lit(b / 10)).cast("int") for b in range(1, 10)])


def calibration(pairs: DataFrame, models: tuple[str, ...] = ("markov", "boosted")) -> DataFrame:
    """Mean forecast and observed share for each model, state and tenth of probability, from ``{model}_p{k}``."""
    forecasts = F.array(
        *[
            F.struct(F.lit(m).alias("model"), F.lit(k).alias("state_code"), F.col(f"{m}_p{k}").alias("p"))
            for m in models
            for k in range(K)
        ]
    )
    return (
        pairs.select("actual_code", F.inline(forecasts))
        .groupBy("model", "state_code", probability_band(F.col("p")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("p").alias("mean_prob"),
            F.avg((F.col("actual_code") == F.col("state_code")).cast("double")).alias("observed_share"),
        )
    )


def error_differences(pairs: DataFrame, forecasts: dict[tuple[str, str], Column], direct: Column) -> DataFrame:
    """How much larger each forecast's absolute error is than that of ``direct`` on the same pairs.

    The interval allows for customers with several pairs: errors are summed by customer before their spread is taken.
    """
    error = lambda forecast: F.abs(forecast - F.col("actual_value"))
    by_customer = pairs.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum(error(direct)).alias("direct"),
        *[F.sum(error(f)).alias(f"e{i}") for i, f in enumerate(forecasts.values())],
        *[F.sum(error(f) - error(direct)).alias(f"d{i}") for i, f in enumerate(forecasts.values())],
    )
    numbers = range(len(forecasts))
    means = by_customer.agg(
        F.sum("m").alias("n"), *[(F.sum(f"d{i}") / F.sum("m")).alias(f"mean{i}") for i in numbers]
    ).first()
    spread = lambda i: F.col(f"d{i}") - F.col("m") * F.lit(means[f"mean{i}"]).cast("double")
    totals = by_customer.agg(
        F.coalesce(F.sum("m"), F.lit(0)).alias("n"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("direct").alias("direct"),
        *[F.sum(f"e{i}").alias(f"e{i}") for i in numbers],
        *[F.sum(spread(i) ** 2).alias(f"s{i}") for i in numbers],
    )
    n = F.col("n")
    rows = []
    for i, (model, mapping) in enumerate(forecasts):
        difference, std_error = F.lit(means[f"mean{i}"]).cast("double"), F.sqrt(f"s{i}") / n
        rows.append(
            F.struct(
                F.lit(model).alias("model"),
                F.lit(mapping).alias("mapping"),
                n.alias("n"),
                F.col("customers"),
                (F.col(f"e{i}") / n).alias("mae"),
                (F.col("direct") / n).alias("direct_mae"),
                difference.alias("difference"),
                std_error.alias("std_error"),
                (difference - 1.96 * std_error).alias("lower"),
                (difference + 1.96 * std_error).alias("upper"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


#: Rows among which an input's values are exchanged; more rows are split at random into such groups.
EXCHANGE_ROWS = 100_000


def input_importance(
    model: NextStateModel, rows: DataFrame, inputs: tuple[str, ...], label: str = "next_state_code", seed: int = 42
) -> DataFrame:
    """How much the log-loss of ``model`` rises when one input's values are exchanged between rows.

    Rows are put in a random order, another one for each input, and each takes the value of the next; the last
    takes the first one's. The order depends on row keys and ``seed`` alone.
    """
    key = ["entity_id", "period_start"]
    groups = rows.count() // EXCHANGE_ROWS + 1
    group = F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(groups))
    dealt = spread_for_scoring(rows.select(*key, label, *inputs).withColumn("_group", group), "_group")
    for name in inputs:
        w = Window.partitionBy("_group").orderBy(F.xxhash64(*key, F.lit(name), F.lit(seed)), *key)
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        dealt = dealt.withColumn(f"_{name}", F.coalesce(F.lead(name).over(w), F.first(name).over(whole)))
    variants = [
        F.struct(F.lit(changed).alias("input"), *[F.col(f"_{c}" if c == changed else c).alias(c) for c in inputs])
        for changed in ("", *inputs)
    ]
    scored = model.next_state(dealt.select(label, F.inline(F.array(*variants))))
    losses = scored.groupBy("input").agg(
        F.count(F.lit(1)).alias("n"), F.avg(clipped_neg_log(S.pick(S.prob_array(), F.col(label)))).alias("loss")
    )
    found = {r["input"]: r for r in losses.collect()}
    base = found[""]["loss"] if found else None
    report = [
        (c, found[c]["n"], base, found[c]["loss"], found[c]["loss"] - base) if found else (c, 0, None, None, None)
        for c in inputs
    ]
    return rows.sparkSession.createDataFrame(
        report, "input string, n bigint, log_loss double, shuffled_log_loss double, loss_rise double"
    )


def rolling_backtest(panel: DataFrame, h: int = 2) -> DataFrame:
    """Scores of Markov forecasts made at every month from what was known then.

    A row takes part in the matrix of every later month, and in the averages from its own month on, once its
    customer has bought anything. So each month's model is a running sum over small monthly counts, and
    the panel is read twice in all, not once for each month.
    """
    known = panel.filter(F.col("first_active").isNotNull())
    months = [r[0] for r in panel.select("period_start").distinct().orderBy("period_start").collect()]
    # One row for each month of the calendar.
    calendar = panel.sparkSession.createDataFrame(
        [(m, n) for m, n in zip(months, [*months[1:], None])], "month date, next_month date"
    )
    rows = known.join(F.broadcast(calendar), F.col("period_start") == F.col("month"))
    in_matrix = F.greatest("next_month", "first_active")
    cells = [(i, j) for i in range(K) for j in range(K)]
    moves = (
        rows.filter(F.col("next_month").isNotNull())
        .groupBy(in_matrix.alias("month"))
        .agg(*[F.count_if((F.col("state_code") == i) & (F.col("next_state_code") == j)).alias(f"c{i}{j}") for i, j in cells])
    )
    values = rows.groupBy(F.greatest("period_start", "first_active").alias("month")).agg(
        *[F.count_if(F.col("state_code") == k).alias(f"n{k}") for k in range(K)],
        *[F.sum(F.when(F.col("state_code") == k, F.col("value"))).alias(f"v{k}") for k in range(K)],
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    names = [*[f"c{i}{j}" for i, j in cells], *[f"{x}{k}" for x in "nv" for k in range(K)]]
    sums = calendar.join(moves, "month", "left").join(values, "month", "left")
    sums = sums.select("month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names])

    def chance(i: int, j: int) -> Column:
        row = reduce(lambda a, b: a + b, [F.col(f"c{i}{k}") for k in range(K)])
        return F.when(row > 0, F.col(f"c{i}{j}") / row).otherwise(1.0 if i == j else 0.0)

    models = sums.select(
        "month",
        F.array(*[F.array(*[chance(i, j) for j in range(K)]) for i in range(K)]).alias("matrix"),
        F.array(*[F.when(F.col(f"n{k}") > 0, F.col(f"v{k}") / F.col(f"n{k}")).otherwise(0.0) for k in range(K)]).alias("averages"),
    )
    # Partners are looked for in the whole panel, not within a split.
    whole = known.select("entity_id", "period_start", "first_active", "state_code", "value", F.lit(True).alias("is_train"))
    pairs = horizon_ops.with_partner(whole, "M", h, {"actual_code": "state_code", "actual_value": "value"})
    p = markov.propagate(markov.one_hot_array(F.col("state_code")), F.col("matrix"), h)
    scored = (
        pairs.filter(F.col("has_partner") & (F.col("first_active") <= F.col("period_start")))
        .join(F.broadcast(models), F.col("period_start") == F.col("month"))
        .withColumn("_p", p)
        .select(
            F.col("period_start").alias("origin"),
            "actual_code",
            "actual_value",
            *S.prob_columns(F.col("_p")),
            S.argmax_array(F.col("_p")).alias("predicted_code"),
            value_ops.expected_value([F.col("_p")[k] for k in range(K)], [F.col("averages")[k] for k in range(K)]).alias("expected_value"),
        )
    )
    target = P.shift_periods(F.col("month"), h, "M")
    origins = calendar.select(F.col("month").alias("origin"), target.alias("target_period")).filter(
        F.col("target_period").isin(months) & (F.col("origin") > F.lit(months[0] if months else None))
    )
    scores = forecast_scores(scored, by=("origin",))
    metrics = ("accuracy", "weighted_f1", "log_loss", "mae", "rmse", "r2")
    return origins.join(scores, "origin", "left").select(
        "origin", "target_period", F.coalesce("n", F.lit(0)).cast("long").alias("n"), *metrics
    )
