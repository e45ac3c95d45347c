"""Each chart query against its reference SQL in DuckDB over the same tables."""

import pytest

from chartlens.plans import chart_queries as Q
from chartlens.plans import chart_sql as S
from compare import compare_rows, duck_connection

PAIRS = [
    ("clean_chart_entries", S.CLEAN_CHART_ENTRIES_SQL),
    ("build_audio_dimension", S.BUILD_AUDIO_DIMENSION_SQL),
    ("build_genre_dimension", S.BUILD_GENRE_DIMENSION_SQL),
    ("enrich_chart_facts", S.ENRICH_CHART_FACTS_SQL),
    ("genre_kpis", S.GENRE_KPIS_SQL),
    ("market_trends", S.MARKET_TRENDS_SQL),
    ("genre_diversity", S.GENRE_DIVERSITY_SQL),
    ("chart_success_rate", S.CHART_SUCCESS_RATE_SQL),
    ("genre_growth_index", S.GENRE_GROWTH_INDEX_SQL),
    ("high_potential_tracks", S.HIGH_POTENTIAL_TRACKS_SQL),
    ("validate_kpis", S.VALIDATE_KPIS_SQL),
    ("corrupt_value_counts", S.CORRUPT_VALUE_COUNTS_SQL),
    ("success_score_profile", S.SUCCESS_SCORE_PROFILE_SQL),
    ("market_potential_profile", S.MARKET_POTENTIAL_PROFILE_SQL),
    ("streams_imputation_medians", S.STREAMS_MEDIANS_SQL),
    ("trend_series", S.TREND_SERIES_SQL),
    ("trend_series_fallback", S.TREND_SERIES_FALLBACK_SQL),
    ("danceability_energy_regression", S.DANCEABILITY_ENERGY_REGRESSION_SQL),
    ("score_histogram", S.SCORE_HISTOGRAM_SQL),
    ("other_share_alert", S.OTHER_SHARE_ALERT_SQL),
    ("feature_correlation", S.FEATURE_CORRELATION_SQL),
    ("headline_kpis", S.HEADLINE_KPIS_SQL),
    ("top_genre_shares", S.TOP_GENRE_SHARES_SQL),
    ("genre_share_by_market_year", S.GENRE_SHARES_SQL),
    ("regression_trend_line", S.REGRESSION_TREND_LINE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, folder, name, sql):
    df = getattr(Q, name)(spark, folder)
    got = df.collect()
    want = duck_connection(folder).execute(sql).fetchall()
    assert compare_rows(got, want, df.columns, rel=1e-7, abs_=1e-7) == []
