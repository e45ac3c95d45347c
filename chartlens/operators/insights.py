"""Insight queries over the genre KPI table, the enriched chart entries and
the high-potential tracks: slices, headline figures, top genres, correlation,
regression, histograms, samples and ranked track lists.

All of them reduce fact rows with one grouped aggregate first; anything that
follows (ranking genres, choosing a top genre, combining market selections)
works on those small aggregates.  Limits appear only where the result is a
top-k list or a sample, and always with key tie-breakers so results do not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.config import AUDIO_BOUNDS, CORRELATION_FEATURES, MARKETS, OTHER
from chartlens.functions.expressions import percent_encode_path, shorten
from chartlens.operators.stats import approx_medians, exact_medians

ALL = "ALL"


def slice_scope(
    df: DataFrame,
    markets: Sequence[str] | None = None,
    year: int | str | None = None,
    scope: str = "FILTERED",
) -> DataFrame:
    """Filter to the chosen markets (skipped for all markets or GLOBAL scope)
    and, unless ``year`` is None or ``ALL``, to that year."""
    chosen = list(markets) if markets else list(MARKETS)
    if scope != "GLOBAL" and set(chosen) != set(MARKETS):
        df = df.where(F.col("market").isin(chosen))
    if year is not None and year != ALL:
        df = df.where(F.col("year") == int(year))
    return df


def _one_row(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """A one-row frame of scalar subqueries, anchored on a global aggregate."""
    return df.agg(F.count(F.lit(1)).alias("_n")).select(
        *[c.alias(name) for name, c in columns.items()]
    )


def _top_genre(kpis: DataFrame) -> Column:
    ranked = (
        kpis.groupBy("genre_harmonized")
        .agg(F.avg("market_share_percent").alias("_s"))
        .agg(F.min_by("genre_harmonized", F.struct(-F.col("_s"), F.col("genre_harmonized"))).alias("g"))
    )
    return ranked.select("g").scalar()


def _mean_of_slice_means(kpis: DataFrame, col: str) -> Column:
    per_slice = kpis.groupBy("market", "year").agg(F.avg(col).alias("_m"))
    return per_slice.agg(F.avg("_m")).scalar()


def headline_kpis(
    kpis: DataFrame,
    facts: DataFrame,
    markets: Sequence[str] | None = None,
    scope: str = "FILTERED",
    cutoff: float = 65.0,
) -> DataFrame:
    """One row: mean diversity and growth (means of per-(market, year) means),
    success rate of entries, and the genre with the highest mean share."""
    k = slice_scope(kpis, markets, None, scope)
    e = slice_scope(facts, markets, None, scope)
    success = e.agg(
        F.coalesce(
            F.lit(100.0) * F.count_if(F.col("success_score") >= cutoff) / F.nullif(F.count(F.lit(1)), F.lit(0)),
            F.lit(0.0),
        )
    ).scalar()
    return _one_row(
        k,
        {
            "diversity": _mean_of_slice_means(k, "shannon_diversity"),
            "growth": _mean_of_slice_means(k, "growth_momentum_index"),
            "success_rate_percent": success,
            "top_genre": _top_genre(k),
        },
    )


def market_selections(markets: Sequence[str] = MARKETS) -> list[list[str]]:
    """Every non-empty subset of ``markets``, each sorted alphabetically."""
    out = []
    for size in range(1, len(markets) + 1):
        for combo in combinations(sorted(markets), size):
            out.append(list(combo))
    return out


def headline_kpis_all_scopes(
    kpis: DataFrame, facts: DataFrame, markets: Sequence[str] = MARKETS, cutoff: float = 65.0
) -> DataFrame:
    """Headline figures for every market selection at once.

    Each selection's figures combine per-market partial aggregates (sums and
    counts), so the fact table is read once for all selections; the selection
    table joins to them by market (an equi-join on a handful of rows).
    """
    spark = kpis.sparkSession
    members = spark.createDataFrame(
        [(",".join(s), m) for s in market_selections(markets) for m in s],
        "markets string, market string",
    )
    slice_means = kpis.groupBy("market", "year").agg(
        F.avg("shannon_diversity").alias("_d"), F.avg("growth_momentum_index").alias("_g")
    )
    per_market = slice_means.groupBy("market").agg(
        F.sum("_d").alias("_d_sum"), F.sum("_g").alias("_g_sum"), F.count(F.lit(1)).alias("_slices")
    )
    success = facts.groupBy("market").agg(
        F.count(F.lit(1)).alias("_entries"),
        F.count_if(F.col("success_score") >= cutoff).alias("_hits"),
    )
    genre_parts = kpis.groupBy("market", "genre_harmonized").agg(
        F.sum("market_share_percent").alias("_s_sum"), F.count(F.lit(1)).alias("_s_n")
    )
    figures = (
        members.join(F.broadcast(per_market), "market", "left")
        .join(F.broadcast(success), "market", "left")
        .groupBy("markets")
        .agg(
            (F.sum("_d_sum") / F.sum("_slices")).alias("diversity"),
            (F.sum("_g_sum") / F.sum("_slices")).alias("growth"),
            F.coalesce(
                F.lit(100.0) * F.sum("_hits") / F.nullif(F.sum("_entries"), F.lit(0)), F.lit(0.0)
            ).alias("success_rate_percent"),
        )
    )
    top = (
        members.join(genre_parts, "market")
        .groupBy("markets", "genre_harmonized")
        .agg((F.sum("_s_sum") / F.sum("_s_n")).alias("_mean"))
        .groupBy("markets")
        .agg(F.min_by("genre_harmonized", F.struct(-F.col("_mean"), F.col("genre_harmonized"))).alias("top_genre"))
    )
    return figures.join(top, "markets", "left").select(
        "markets", "diversity", "growth", "success_rate_percent", "top_genre"
    )


def top_genre_shares(
    kpis: DataFrame, markets: Sequence[str] | None = None, year: int | str | None = ALL, k: int = 5
) -> DataFrame:
    """Mean share, growth and diversity per (genre, market) for the ``k`` genres
    with the highest mean of their per-market mean shares."""
    sliced = slice_scope(kpis, markets, year)
    per = sliced.groupBy("genre_harmonized", "market").agg(
        F.avg("market_share_percent").alias("mean_share"),
        F.avg("growth_momentum_index").alias("mean_growth"),
        F.avg("shannon_diversity").alias("mean_diversity"),
    )
    best = (
        per.groupBy("genre_harmonized")
        .agg(F.avg("mean_share").alias("_rank"))
        .orderBy(F.col("_rank").desc(), F.col("genre_harmonized").asc())
        .limit(k)
        .select("genre_harmonized")
    )
    return per.join(F.broadcast(best), "genre_harmonized", "left_semi")


def _varies(a: Column, b: Column) -> Column:
    """Whether ``a`` has two values or more where both are known.  Sums of squares
    don't tell: rounding leaves them above 0 for a constant."""
    known = F.when(a.isNotNull() & b.isNotNull(), a)
    return F.min(known) < F.max(known)


def feature_correlation(
    facts: DataFrame, markets: Sequence[str] | None = None, features: Sequence[str] = CORRELATION_FEATURES
) -> DataFrame:
    """Pearson matrix with pairwise deletion.

    All entries of a track have the same features, so entries are only counted per
    track, and the sums of the unordered pairs run over tracks, each weighed by its
    entries.  Values are taken from the middle of their valid range, which keeps the
    sums of squares exact enough to subtract.
    """
    tracks = slice_scope(facts, markets).groupBy(*features).agg(F.count(F.lit(1)).alias("_w"))
    middle = {f: sum(AUDIO_BOUNDS.get(f, (0.0, 0.0))) / 2 for f in features}
    tracks = tracks.select("_w", *[(F.col(f) - F.lit(middle[f])).alias(f) for f in features])
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a), F.col(b)
        w = F.when(x.isNotNull() & y.isNotNull(), F.col("_w"))
        sums = {"n": w, "x": w * x, "y": w * y, "xx": w * x * x, "yy": w * y * y, "xy": w * x * y}
        aggs += [F.sum(value).alias(f"{name}{i}") for name, value in sums.items()]
        aggs += [_varies(x, y).alias(f"dx{i}"), _varies(y, x).alias(f"dy{i}")]
    cells = []
    for i, (a, b) in enumerate(pairs):
        n, x, y, xx, yy, xy = (F.col(f"{name}{i}") for name in ("n", "x", "y", "xx", "yy", "xy"))
        defined = (n >= 2) & F.col(f"dx{i}") & F.col(f"dy{i}")
        r = F.when(defined, F.lit(1.0) if a == b else (xy - x * y / n) / F.sqrt((xx - x * x / n) * (yy - y * y / n)))
        n = F.coalesce(n, F.lit(0))
        for one, other in {(a, b), (b, a)}:
            cells.append(F.struct(F.lit(one).alias("feature_a"), F.lit(other).alias("feature_b"), n.alias("n"), r.alias("r")))
    return tracks.agg(*aggs).select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def danceability_energy_regression(
    facts: DataFrame, markets: Sequence[str] | None = None, x: str = "danceability", y: str = "energy"
) -> DataFrame:
    """Per market, least squares of ``y`` on ``x`` over complete pairs."""
    e = slice_scope(facts, markets)
    xc, yc = F.col(x), F.col(y)
    both = xc.isNotNull() & yc.isNotNull()
    g = e.groupBy("market").agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"),
        F.regr_sxy(yc, xc).alias("_sxy"),
        F.regr_avgx(yc, xc).alias("_mx"),
        F.regr_avgy(yc, xc).alias("_my"),
        F.min(F.when(both, xc)).alias("x_min"),
        F.max(F.when(both, xc)).alias("x_max"),
        _varies(yc, xc).alias("_dy"),
    )
    x_varies = F.col("x_min") < F.col("x_max")
    fit = (F.col("n") >= 3) & x_varies
    slope = F.col("_sxy") / F.col("_sxx")
    r2 = F.when(
        (F.col("n") >= 3) & F.col("_dy"),
        F.when(x_varies, F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).otherwise(0.0),
    )
    return g.select(
        "market",
        F.col("n").cast("bigint").alias("n"),
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
        "x_min",
        "x_max",
    )


def regression_trend_line(fits: DataFrame, points: int = 50) -> DataFrame:
    """``points`` evenly spaced points of each market's fitted line."""
    i = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    xs = fits.where(F.col("slope").isNotNull()).select("market", "slope", "intercept", "x_min", "x_max", i)
    x = F.col("x_min") + (F.col("x_max") - F.col("x_min")) * F.col("i") / F.lit(points - 1)
    return xs.select("market", "i", x.alias("x"), (F.col("intercept") + F.col("slope") * x).alias("y"))


def score_histogram(
    facts: DataFrame, markets: Sequence[str] | None = None, bins: int = 40, top: float = 100.0
) -> DataFrame:
    """Per (market, bin) counts of scores in ``bins`` equal bins over 0..top,
    with the exact median score of all selected rows on every row."""
    e = slice_scope(facts, markets)
    width = top / bins
    b = F.least(F.floor(F.col("success_score") / width) + 1, F.lit(bins)).cast("int")
    counts = e.groupBy("market", b.alias("bin")).agg(F.count(F.lit(1)).alias("entries"))
    median = exact_medians(e, [], "success_score").select("median").scalar()
    return counts.select(
        "market",
        "bin",
        (F.lit(width) * (F.col("bin") - 1)).alias("lower"),
        (F.lit(width) * F.col("bin")).alias("upper"),
        "entries",
        median.alias("median_score"),
    )


def score_median_approx(
    facts: DataFrame, markets: Sequence[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate median score per chosen market and over all of them."""
    e = slice_scope(facts, markets)
    per_market = approx_medians(e, ["market"], "success_score", accuracy)
    overall = approx_medians(e, [], "success_score", accuracy).withColumn("market", F.lit(ALL))
    cols = ["market", F.col("n").alias("n"), F.col("median").alias("median_score")]
    return per_market.select(*cols).unionByName(overall.select(*cols))


def trend_series(
    trends: DataFrame, markets: Sequence[str] | None = None, year: int | str | None = ALL
) -> DataFrame:
    """Market trend rows of the selection, ordered by market then year."""
    return slice_scope(trends, markets, year).select(
        "market", "year", "total_streams", "market_share_percent"
    ).orderBy("market", "year")


def trend_series_fallback(
    kpis: DataFrame, markets: Sequence[str] | None = None, year: int | str | None = ALL
) -> DataFrame:
    """Mean genre share per (market, year) from the KPI table, when no trends
    table exists; shares are rounded, so the mean is near 100 / genres."""
    return (
        slice_scope(kpis, markets, year)
        .groupBy("market", "year")
        .agg(F.count(F.lit(1)).alias("genres"), F.avg("market_share_percent").alias("mean_share"))
        .orderBy("market", "year")
    )


def other_share_alert(
    kpis: DataFrame, markets: Sequence[str] | None = None, year: int | str | None = ALL, limit: float = 40.0
) -> DataFrame:
    """Mean ``Other`` share of the selection and whether it reaches ``limit``."""
    k = slice_scope(kpis, markets, year)
    share = F.avg(F.when(F.col("genre_harmonized") == OTHER, F.col("market_share_percent")))
    return k.agg(share.alias("other_share")).select(
        "other_share", F.coalesce(F.col("other_share") >= limit, F.lit(False)).alias("alert")
    )


def sample_key(seed: int, keys: Sequence[str]) -> Column:
    """A repeatable pseudo-random order: a seeded hash of the row's key."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def track_sample(
    facts: DataFrame,
    n: int = 1000,
    seed: int = 42,
    markets: Sequence[str] | None = None,
    keys: Sequence[str] = ("track_id", "date", "market"),
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by the smallest
    seeded hash of the key (ties by key); the same seed and input give the same
    rows however the input is partitioned."""
    e = slice_scope(facts, markets)
    order = [sample_key(seed, keys)] + [F.col(k) for k in keys]
    return e.orderBy(*order).limit(n).select(
        "track_id", "date", "market", "title", "artist", "danceability", "energy", "success_score"
    )


def sample_top_three(sample: DataFrame, k: int = 3) -> DataFrame:
    """The best-scoring rows of a sample as ``artist – name (Score n)`` lines."""
    w = Window.orderBy(F.col("success_score").desc(), "track_id", "date", "market")
    top = sample.orderBy(F.col("success_score").desc(), "track_id", "date", "market").limit(k)
    line = F.format_string(
        "%s – %s (Score %.1f)",
        F.coalesce(F.col("artist"), F.lit("Unknown")),
        F.coalesce(F.col("title"), F.lit("Unknown")),
        F.col("success_score"),
    )
    return top.select(
        F.row_number().over(w).alias("position"), "track_id", "date", "market", "success_score", line.alias("line")
    )


def top_high_potential_tracks(
    high_potential: DataFrame,
    markets: Sequence[str] | None = None,
    k: int = 20,
    link_base: str = "https://open.tunestream.example/search/",
) -> DataFrame:
    """The ``k`` best high-potential tracks with labels, search link and bar."""
    hp = slice_scope(high_potential, markets)
    order = [F.col("success_score").desc(), F.col("track_id").asc(), F.col("market").asc()]
    top = hp.orderBy(*order).limit(k)
    name = F.when(F.coalesce(F.col("track_name"), F.lit("")) == "", F.lit("Unknown")).otherwise(F.col("track_name"))
    artist = F.when(F.coalesce(F.col("artist"), F.lit("")) == "", F.lit("Unknown")).otherwise(F.col("artist"))
    bar = F.when(F.col("success_score") < 0, 0.0).when(F.col("success_score") > 100, 100.0).otherwise(F.col("success_score"))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "track_id",
        "market",
        shorten(name, 35).alias("name_label"),
        shorten(artist, 25).alias("artist_label"),
        F.concat(F.lit(link_base), percent_encode_path(F.concat_ws(" ", name, artist))).alias("link"),
        "success_score",
        bar.alias("score_bar"),
    )
