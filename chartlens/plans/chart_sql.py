"""Reference SQL (DuckDB dialect) for the chart queries, used by the tests.

Each constant is a complete query over the raw tables registered as views
under their names.  They state the results independently of the Spark plans:
straightforward window and subquery SQL with no concern for scale.
"""

from __future__ import annotations

# Unicode white space, trimmed from both ends of region, genre and numeric text.
_WS = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(c: str) -> str:
    t = _strip(c)
    v = f"(CASE WHEN regexp_matches({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def _clip(v: str, lo: float | None, hi: float | None) -> str:
    out = v
    if lo is not None:
        out = f"(CASE WHEN {v} < {lo} THEN {lo} ELSE {out} END)"
    if hi is not None:
        out = f"(CASE WHEN {v} > {hi} THEN {hi} ELSE {out} END)"
    return out


def _round(x: str, digits: int = 2) -> str:
    scale = 10**digits
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


DEDUPLICATED_CHART_ROWS_SQL = f"""
SELECT track_id, date, year, market, title, artist, rank, streams, url, region, chart, trend, ord
FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id, date, market ORDER BY ord) AS rn
  FROM (
    SELECT
      NULLIF(regexp_extract(url, 'track/([A-Za-z0-9]+)', 1), '') AS track_id,
      d AS date, CAST(year(d) AS INTEGER) AS year, market, title, artist,
      {_clip(_num('rank'), 1.0, 200.0)} AS rank,
      {_clip(_num('streams'), 0.0, None)} AS streams,
      url, region_t AS region, chart, trend, ord
    FROM (
      SELECT *,
        CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
             THEN TRY_CAST(date AS DATE) END AS d,
        {_strip('region')} AS region_t,
        CASE {_strip('region')} WHEN 'Germany' THEN 'DE' WHEN 'United Kingdom' THEN 'UK'
             WHEN 'Brazil' THEN 'BR' END AS market
      FROM charts
    ) s
    WHERE market IS NOT NULL AND year(d) BETWEEN 2017 AND 2021
  ) p
) q
WHERE rn = 1
"""

STREAMS_MEDIANS_SQL = f"""
SELECT year, market, median(streams) AS median_streams,
       count(*) FILTER (WHERE streams IS NULL) AS missing,
       coalesce(median(streams) > 0, false) AS filled
FROM ({DEDUPLICATED_CHART_ROWS_SQL}) k
GROUP BY year, market
"""

CLEAN_CHART_ENTRIES_SQL = f"""
SELECT k.track_id, k.date, k.year, k.market, k.title, k.artist, k.rank,
       CASE WHEN k.streams IS NULL AND m.median_streams > 0 THEN m.median_streams ELSE k.streams END AS streams,
       k.url, k.region, k.chart, k.trend, k.ord
FROM ({DEDUPLICATED_CHART_ROWS_SQL}) k
LEFT JOIN ({STREAMS_MEDIANS_SQL}) m USING (year, market)
WHERE k.track_id IS NOT NULL
  AND (CASE WHEN k.streams IS NULL AND m.median_streams > 0 THEN m.median_streams ELSE k.streams END) > 0
"""

_FIRST_TRACK_ROWS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY ord) AS rn
  FROM (SELECT *, NULLIF(regexp_extract(Uri, 'track/([A-Za-z0-9]+)', 1), '') AS track_id FROM track_meta) t
  WHERE track_id IS NOT NULL
) x WHERE rn = 1
"""

BUILD_AUDIO_DIMENSION_SQL = f"""
SELECT track_id,
  {_clip(_num('danceability'), 0.0, 1.0)} AS danceability,
  {_clip(_num('energy'), 0.0, 1.0)} AS energy,
  {_clip(_num('acoustics'), 0.0, 1.0)} AS acousticness,
  {_clip(_num('valence'), 0.0, 1.0)} AS valence,
  {_clip(_num('tempo'), 30.0, 250.0)} AS tempo,
  {_clip(_num('speechiness'), 0.0, 1.0)} AS speechiness,
  {_clip(_num('instrumentalness'), 0.0, 1.0)} AS instrumentalness,
  {_clip(_num('liveliness'), 0.0, 1.0)} AS liveness,
  {_clip(_num('Popularity'), 0.0, 100.0)} AS popularity,
  {_num('Artist_followers')} AS artist_followers,
  Release_date AS release_date,
  {_num('Top10_dummy')} AS top10_dummy,
  {_num('Top50_dummy')} AS top50_dummy
FROM ({_FIRST_TRACK_ROWS}) f
"""

BUILD_GENRE_DIMENSION_SQL = f"""
SELECT track_id, Genre AS genre,
  coalesce(
    (SELECT r.category FROM genre_rules r WHERE r.key = lower({_strip('f.Genre')})),
    (SELECT r.category FROM genre_rules r WHERE contains(lower({_strip('f.Genre')}), r.key)
       ORDER BY r.priority LIMIT 1),
    'Other') AS genre_harmonized
FROM ({_FIRST_TRACK_ROWS}) f
"""

_JOINED = f"""
SELECT c.*, a.danceability, a.energy, a.acousticness, a.valence, a.tempo, a.speechiness,
       a.instrumentalness, a.liveness, a.popularity, a.artist_followers, a.release_date,
       a.top10_dummy, a.top50_dummy, coalesce(g.genre_harmonized, 'Other') AS genre_harmonized
FROM ({CLEAN_CHART_ENTRIES_SQL}) c
LEFT JOIN ({BUILD_AUDIO_DIMENSION_SQL}) a USING (track_id)
LEFT JOIN ({BUILD_GENRE_DIMENSION_SQL}) g USING (track_id)
"""

ENRICH_CHART_FACTS_SQL = f"""
WITH j AS ({_JOINED}),
mx AS (
  SELECT max(coalesce(ln(1 + streams), 0)) AS s,
         max(coalesce(ln(1 + greatest(artist_followers, 0)), 0)) AS f
  FROM j
)
SELECT j.*,
  coalesce(0.125 * (200 - rank), 0)
  + CASE WHEN mx.s > 0 THEN coalesce(15 * ln(1 + streams) / mx.s, 0) ELSE 0 END
  + coalesce(15 * danceability, 0) + coalesce(15 * energy, 0)
  + CASE WHEN mx.f > 0 THEN 20 * coalesce(ln(1 + greatest(artist_followers, 0)), 0) / mx.f ELSE 0 END
  + coalesce(10 * least(greatest(top10_dummy, 0), 1), 0) AS success_score
FROM j, mx
"""

GENRE_KPIS_SQL = f"""
WITH e AS ({ENRICH_CHART_FACTS_SQL}),
g AS (
  SELECT year, market, genre_harmonized, sum(streams) AS streams_total, count(*) AS n,
         count(*) FILTER (WHERE success_score >= 65) AS succ
  FROM e GROUP BY year, market, genre_harmonized
),
w AS (
  SELECT *,
    100.0 * streams_total / sum(streams_total) OVER (PARTITION BY year, market) AS share,
    n * 1.0 / sum(n) OVER (PARTITION BY year, market) AS p,
    100.0 * succ / n AS success,
    max(CASE WHEN year = 2017 THEN streams_total END) OVER (PARTITION BY market, genre_harmonized) AS base
  FROM g
),
x AS (
  SELECT *,
    -sum(p * ln(p + 1e-12)) OVER (PARTITION BY year, market) AS diversity,
    CASE WHEN year > 2017 AND base > 0 THEN 100.0 * streams_total / base ELSE 100.0 END AS growth
  FROM w
)
SELECT market, year, genre_harmonized AS genre, genre_harmonized, streams_total,
  {_round('share')} AS market_share_percent,
  growth AS index_growth_2017_2021,
  {_round('diversity', 3)} AS shannon_diversity,
  {_round('success')} AS success_rate_percent,
  {_round(f"0.4 * {_round('share')} + 0.3 * success + 0.3 * least(growth, 200) / 2")} AS market_potential_score,
  {_round('growth')} AS growth_momentum_index
FROM x
"""

MARKET_TRENDS_SQL = f"""
WITH t AS (
  SELECT year, market, sum(streams) AS total_streams FROM ({CLEAN_CHART_ENTRIES_SQL}) c GROUP BY year, market
)
SELECT year, market, total_streams,
  {_round('100.0 * total_streams / sum(total_streams) OVER (PARTITION BY year)')} AS market_share_percent
FROM t
"""

GENRE_DIVERSITY_SQL = f"""
WITH c AS (
  SELECT year, market, genre_harmonized, count(*) AS n FROM ({ENRICH_CHART_FACTS_SQL}) e
  GROUP BY year, market, genre_harmonized
), p AS (
  SELECT *, n * 1.0 / sum(n) OVER (PARTITION BY year, market) AS p FROM c
)
SELECT year, market, count(*) AS genres, {_round('-sum(p * ln(p + 1e-12))', 3)} AS shannon_diversity
FROM p GROUP BY year, market
"""

CHART_SUCCESS_RATE_SQL = f"""
SELECT year, market, count(*) AS entries,
  count(*) FILTER (WHERE success_score >= 65) AS successes,
  100.0 * count(*) FILTER (WHERE success_score >= 65) / count(*) AS success_rate_percent
FROM ({ENRICH_CHART_FACTS_SQL}) e GROUP BY year, market
"""

GENRE_GROWTH_INDEX_SQL = f"""
WITH g AS (
  SELECT market, year, genre_harmonized, sum(streams) AS streams_total
  FROM ({ENRICH_CHART_FACTS_SQL}) e GROUP BY market, year, genre_harmonized
), b AS (
  SELECT *, max(CASE WHEN year = 2017 THEN streams_total END)
              OVER (PARTITION BY market, genre_harmonized) AS base_streams FROM g
)
SELECT market, year, genre_harmonized, streams_total, base_streams,
  CASE WHEN year > 2017 AND base_streams > 0 THEN 100.0 * streams_total / base_streams ELSE 100.0 END AS growth_index
FROM b
"""

HIGH_POTENTIAL_TRACKS_SQL = f"""
WITH e AS ({ENRICH_CHART_FACTS_SQL}),
y AS (SELECT DISTINCT year FROM e ORDER BY year DESC LIMIT 2),
r AS (SELECT * FROM e WHERE year IN (SELECT year FROM y))
SELECT track_id, market, sum(streams) AS total_streams, avg(rank) AS rank,
  arg_min(title, ord) FILTER (WHERE title IS NOT NULL) AS track_name,
  arg_min(artist, ord) FILTER (WHERE artist IS NOT NULL) AS artist,
  arg_min(genre_harmonized, ord) FILTER (WHERE genre_harmonized IS NOT NULL) AS genre_harmonized,
  max(year) AS year, avg(success_score) AS success_score,
  arg_min(danceability, ord) FILTER (WHERE danceability IS NOT NULL) AS danceability,
  arg_min(energy, ord) FILTER (WHERE energy IS NOT NULL) AS energy,
  arg_min(valence, ord) FILTER (WHERE valence IS NOT NULL) AS valence
FROM r GROUP BY track_id, market
HAVING sum(streams) >= 1000
"""

SUCCESS_SCORE_PROFILE_SQL = f"""
SELECT count(*) AS entries, min(success_score) AS min_score, avg(success_score) AS mean_score,
       max(success_score) AS max_score
FROM ({ENRICH_CHART_FACTS_SQL}) e
"""

MARKET_POTENTIAL_PROFILE_SQL = f"""
SELECT count(*) AS n, avg(market_potential_score) AS mean, stddev_samp(market_potential_score) AS std,
  min(market_potential_score) AS min,
  quantile_cont(market_potential_score, 0.25) AS p25,
  quantile_cont(market_potential_score, 0.5) AS p50,
  quantile_cont(market_potential_score, 0.75) AS p75,
  max(market_potential_score) AS max
FROM ({GENRE_KPIS_SQL}) k
"""

TREND_SERIES_SQL = f"SELECT market, year, total_streams, market_share_percent FROM ({MARKET_TRENDS_SQL}) t"

TREND_SERIES_FALLBACK_SQL = f"""
SELECT market, year, count(*) AS genres, avg(market_share_percent) AS mean_share
FROM ({GENRE_KPIS_SQL}) k GROUP BY market, year
"""

OTHER_SHARE_ALERT_SQL = f"""
SELECT avg(market_share_percent) AS other_share,
       coalesce(avg(market_share_percent) >= 40, false) AS alert
FROM ({GENRE_KPIS_SQL}) k WHERE genre_harmonized = 'Other'
"""

SCORE_HISTOGRAM_SQL = f"""
WITH e AS ({ENRICH_CHART_FACTS_SQL}),
b AS (SELECT market, CAST(least(floor(success_score / 2.5) + 1, 40) AS INTEGER) AS bin FROM e)
SELECT market, bin, 2.5 * (bin - 1) AS lower, 2.5 * bin AS upper, count(*) AS entries,
       (SELECT median(success_score) FROM e) AS median_score
FROM b GROUP BY market, bin
"""

DANCEABILITY_ENERGY_REGRESSION_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICH_CHART_FACTS_SQL}) x),
m AS (SELECT DISTINCT market FROM e),
p AS (SELECT market, danceability AS x, energy AS y FROM e
      WHERE danceability IS NOT NULL AND energy IS NOT NULL),
s AS (SELECT market, count(*) AS n, avg(x) AS mx, avg(y) AS my, min(x) AS x_min, max(x) AS x_max,
             var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy FROM p GROUP BY market)
SELECT m.market, coalesce(s.n, 0) AS n,
  CASE WHEN s.n >= 3 AND s.vx > 0 THEN s.cxy / s.vx END AS slope,
  CASE WHEN s.n >= 3 AND s.vx > 0 THEN s.my - s.cxy / s.vx * s.mx END AS intercept,
  CASE WHEN s.n >= 3 AND s.vy > 0 THEN
    CASE WHEN s.vx > 0 THEN s.cxy * s.cxy / (s.vx * s.vy) ELSE 0 END END AS r2,
  s.x_min, s.x_max
FROM m LEFT JOIN s USING (market)
"""

VALIDATE_KPIS_SQL = f"""
WITH k AS ({GENRE_KPIS_SQL}),
checks AS (
SELECT 'unique_keys' AS check_name,
  (SELECT count(*) FROM (SELECT 1 FROM k GROUP BY market, year, genre_harmonized HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'share_sums',
  (SELECT count(*) FROM (SELECT sum(market_share_percent) s FROM k GROUP BY market, year)
   WHERE s < 99.8 OR s > 100.2)
UNION ALL SELECT 'growth_varies',
  CASE WHEN (SELECT count(DISTINCT index_growth_2017_2021) FROM k) <= 1 THEN 1 ELSE 0 END
UNION ALL SELECT 'base_year_growth',
  (SELECT count(*) FROM k WHERE year = 2017 AND index_growth_2017_2021 <> 100)
UNION ALL SELECT 'potential_max',
  CASE WHEN (SELECT max(market_potential_score) FROM k) > 150 THEN 1 ELSE 0 END
)
SELECT check_name, violations, violations = 0 AS passed FROM checks
"""

CORRUPT_VALUE_COUNTS_SQL = f"""
WITH c AS (
  SELECT rank, streams FROM charts
  WHERE (CASE {_strip('region')} WHEN 'Germany' THEN 1 WHEN 'United Kingdom' THEN 1 WHEN 'Brazil' THEN 1 END) = 1
    AND year(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(date AS DATE) END)
        BETWEEN 2017 AND 2021
), m AS ({_FIRST_TRACK_ROWS})
{" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, count({col}) AS present, "
    f"count({col}) FILTER (WHERE {_num(col)} IS NULL) AS corrupt FROM {alias}"
    for t, alias, col in [("charts", "c", "rank"), ("charts", "c", "streams")]
    + [("track_meta", "m", x) for x in ("danceability", "energy", "acoustics", "valence", "tempo",
                                         "speechiness", "instrumentalness", "liveliness", "Popularity")]
)}
"""

EXPORT_ENRICHED_CSV_SQL = f"""
SELECT track_id, date, year, market, title, artist, rank, streams, url, region, chart, trend,
  danceability, energy, acousticness, valence, tempo, speechiness, instrumentalness, liveness,
  popularity, artist_followers, release_date, top10_dummy, top50_dummy, genre_harmonized, success_score
FROM ({ENRICH_CHART_FACTS_SQL}) e
"""

_FEATURES = ["energy", "danceability", "valence", "tempo", "acousticness", "instrumentalness",
             "speechiness", "liveness"]

FEATURE_CORRELATION_SQL = f"""
WITH e AS ({ENRICH_CHART_FACTS_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM e"
    for a in _FEATURES for b in _FEATURES
)

HEADLINE_KPIS_SQL = f"""
WITH k AS ({GENRE_KPIS_SQL}),
e AS ({ENRICH_CHART_FACTS_SQL}),
s AS (SELECT market, year, avg(shannon_diversity) AS d, avg(growth_momentum_index) AS g FROM k GROUP BY market, year)
SELECT (SELECT avg(d) FROM s) AS diversity,
       (SELECT avg(g) FROM s) AS growth,
       (SELECT coalesce(100.0 * count(*) FILTER (WHERE success_score >= 65) / nullif(count(*), 0), 0) FROM e)
         AS success_rate_percent,
       (SELECT genre_harmonized FROM k GROUP BY genre_harmonized
        ORDER BY avg(market_share_percent) DESC, genre_harmonized LIMIT 1) AS top_genre
"""

TOP_GENRE_SHARES_SQL = f"""
WITH k AS ({GENRE_KPIS_SQL}),
per AS (
  SELECT genre_harmonized, market, avg(market_share_percent) AS mean_share,
         avg(growth_momentum_index) AS mean_growth, avg(shannon_diversity) AS mean_diversity
  FROM k GROUP BY genre_harmonized, market
),
best AS (
  SELECT genre_harmonized FROM per GROUP BY genre_harmonized
  ORDER BY avg(mean_share) DESC, genre_harmonized LIMIT 5
)
SELECT * FROM per WHERE genre_harmonized IN (SELECT genre_harmonized FROM best)
"""

# Streams and share of every genre, without the other KPI columns.
GENRE_SHARES_SQL = f"""
SELECT year, market, genre_harmonized, streams_total, market_share_percent FROM ({GENRE_KPIS_SQL})
"""

# Fifty evenly spaced points of each market's fitted line.
REGRESSION_TREND_LINE_SQL = f"""
SELECT market, point, x AS danceability, intercept + slope * x AS energy
FROM (
    SELECT market, slope, intercept, CAST(p AS INT) AS point, x_min + (p - 1) * (x_max - x_min) / 49 AS x
    FROM ({DANCEABILITY_ENERGY_REGRESSION_SQL}) CROSS JOIN range(1, 51) AS points(p)
    WHERE slope IS NOT NULL
)
"""
