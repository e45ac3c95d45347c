import pytest

from chartlens.operators import insights
from chartlens.plans.model import ChartModel


@pytest.fixture(scope="module")
def model(spark, sf001):
    return ChartModel(spark, sf001)


def test_sample_is_repeatable_across_partitionings(model):
    e = model.enriched
    a = {tuple(r) for r in insights.track_sample(e, 200, 42).collect()}
    b = {tuple(r) for r in insights.track_sample(e.repartition(7, "title"), 200, 42).collect()}
    c = {tuple(r) for r in insights.track_sample(e, 200, 43).collect()}
    assert a == b and len(a) == 200 and a != c


def test_all_scopes_equal_single_selections(model):
    every = {r.markets: r for r in insights.headline_kpis_all_scopes(model.kpis, model.enriched).collect()}
    assert len(every) == 7
    for key in ["BR", "DE,UK", "BR,DE,UK"]:
        one = insights.headline_kpis(model.kpis, model.enriched, key.split(",")).first()
        row = every[key]
        assert row.top_genre == one.top_genre
        for c in ["diversity", "growth", "success_rate_percent"]:
            assert row[c] == pytest.approx(one[c], rel=1e-9)


def test_correlation_is_symmetric_with_unit_diagonal(model):
    rows = insights.feature_correlation(model.enriched).collect()
    assert len(rows) == 64
    cells = {(r.feature_a, r.feature_b): (r.n, r.r) for r in rows}
    for (a, b), (n, r) in cells.items():
        assert cells[(b, a)] == (n, r)
        if a == b and r is not None:
            assert r == 1.0


def test_top_genres_limit(model):
    out = insights.top_genre_shares(model.kpis, ["DE"], 2019).collect()
    assert len({r.genre_harmonized for r in out}) == 5
    assert {r.market for r in out} == {"DE"}


def test_top_high_potential_positions(spark, model):
    from chartlens.operators import kpis

    hp = kpis.high_potential_tracks(model.enriched)
    out = insights.top_high_potential_tracks(hp, ["DE", "BR"]).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 21))
    scores = [r.success_score for r in out]
    assert scores == sorted(scores, reverse=True)
    assert all(r.link.startswith("https://open.tunestream.example/search/") and " " not in r.link for r in out)
