"""Operators against brute-force Python versions on small invented rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from sinopse.operators.asof import asof_join
from sinopse.operators.current import current_observations
from sinopse.operators.fixed import attach_fixed, attach_global
from sinopse.operators.forecast import backtest, ses_forecast
from sinopse.operators.neighbours import nearest_points
from sinopse.operators.ordering import dense_position
from sinopse.plans import forecasts
from sinopse.plans.forecasts import backtest_forecasts, forecast_series
from sinopse.plans.places import collate_place_names
from sinopse.sources.current_table import merge_into_current, read_current_table

OBS_SCHEMA = (
    "obs_id bigint, tabela string, serie_id bigint, sigla string, codigo bigint, local string, "
    "ano string, valor double, data_carga string, carregado_em timestamp_ntz"
)


def obs_row(obs_id, serie, codigo, ano, valor, when, local="Lugar"):
    # Invented history row.
    return (obs_id, "tb_x", serie, "XA", codigo, local, ano, valor, when.date().isoformat(), when)


T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def history():
    rows = [
        obs_row(1, 1, 10, "2020", 5.0, T0),
        obs_row(2, 1, 10, " 2020 ", 6.0, T0 + dt.timedelta(days=3)),
        obs_row(3, 1, 10, "2020", None, T0 + dt.timedelta(days=9)),  # a later NULL revision wins
        obs_row(4, 1, 10, "2021", 7.0, T0),
        obs_row(5, 1, 10, "2021", 8.0, T0),  # same load time: greater obs_id wins
        obs_row(6, 2, 11, "2020", 1.0, T0),
    ]
    return rows + [rows[1], rows[4]]  # exact copies of ingested records


def expected_current(rows):
    best = {}
    for r in rows:
        key = (r[2], r[4], int(r[6].strip()))
        if key not in best or (r[9], r[0]) > (best[key][9], best[key][0]):
            best[key] = r
    return [(k[0], k[1], k[2], r[0], r[1], r[3], r[5], r[7], r[8], r[9]) for k, r in best.items()]


def test_current_rows_any_order_and_split(spark):
    rows = history()
    want = expected_current(rows)
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, OBS_SCHEMA).repartition(seed + 1)
        got = [tuple(r) for r in current_observations(df).collect()]
        assert diff_rows(got, want) is None


def test_merge_is_idempotent_and_incremental(spark, scratch):
    rows = history()
    target = f"{scratch}/current"
    merge_into_current(spark.createDataFrame(rows[:3], OBS_SCHEMA), target)
    merge_into_current(spark.createDataFrame(rows[3:], OBS_SCHEMA), target)
    once = [tuple(r) for r in read_current_table(spark, target).collect()]
    merge_into_current(spark.createDataFrame(rows, OBS_SCHEMA), target)
    twice = [tuple(r) for r in read_current_table(spark, target).collect()]
    assert diff_rows(once, expected_current(rows)) is None
    assert diff_rows(twice, once) is None


def test_merge_of_one_row_rewrites_nothing(spark, scratch):
    target = f"{scratch}/current"
    merge_into_current(spark.createDataFrame(history(), OBS_SCHEMA), target)
    before = set(spark.read.parquet(f"{target}/rows").inputFiles())
    merge_into_current(spark.createDataFrame([obs_row(9, 2, 11, "2020", 4.0, T0 + dt.timedelta(days=1))], OBS_SCHEMA), target)
    after = set(spark.read.parquet(f"{target}/rows").inputFiles())
    assert before < after and len(after - before) == 1
    assert [r.valor for r in read_current_table(spark, target).where("obs_id = 9").collect()] == [4.0]


def test_attach_fixed_null_key_is_its_own_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 5.0), (None, 7.0)], "k string, v double")
    got = attach_fixed(df, ["k"], {"t": F.sum("v")}).collect()
    assert sorted(((r.k, r.v, r.t) for r in got), key=str) == sorted([("a", 1.0, 3.0), ("a", 2.0, 3.0), (None, 5.0, 12.0), (None, 7.0, 12.0)], key=str)


def test_attach_global_on_every_row(spark):
    df = spark.createDataFrame([(1,), (5,)], "x int")
    assert sorted(tuple(r) for r in attach_global(df, {"m": F.max("x")}).collect()) == [(1, 5), (5, 5)]


def test_asof_join_brute_force(spark):
    rng = random.Random(7)
    base = [(k, y) for k in range(3) for y in range(2000, 2012) if rng.random() < 0.7]
    other = [(k, y, None if rng.random() < 0.2 else float(rng.randint(1, 99))) for k in range(3) for y in range(1998, 2010) if rng.random() < 0.5]
    b = spark.createDataFrame(base, "k int, ano int")
    o = spark.createDataFrame(other, "k int, ano int, v double")
    got = [tuple(r) for r in asof_join(b, o, ["k"], "ano", {"v": "v"}, "ano_v").collect()]
    want = []
    for k, y in base:
        hits = [(oy, v) for ok, oy, v in other if ok == k and oy <= y and v is not None]
        best = max(hits) if hits else (None, None)
        want.append((k, y, best[0], best[1]))
    assert diff_rows(got, want) is None


def test_dense_position_matches_sorted(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["b", "a", "c", None])) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, s string").repartition(5)
    got = {r.id: r.posicao for r in dense_position(df, [F.col("s").asc_nulls_last(), F.col("id")]).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def python_ses(values, alphas):
    best = None
    for a in alphas:
        level, sse = values[0], 0.0
        for y in values[1:]:
            sse += (y - level) ** 2
            level += a * (y - level)
        if best is None or (sse, a) < (best[0], best[1]):
            best = (sse, a, level)
    return best


def test_ses_forecast_matches_python(spark):
    series = {1: [3.0, 4.0, 6.0, 5.0, 7.0, 100.0], 2: [1.0, 1.0, 2.0], 3: [9.0, 8.0]}
    rows = [(k, 2000 + i, v) for k, vals in series.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k int, ano int, v double")
    got = {(r.k, r.horizonte): r for r in ses_forecast(df, ["k"], "ano", "v", horizon=2).collect()}
    alphas = [round(0.1 * i, 1) for i in range(1, 10)]
    for k, vals in series.items():
        fit = vals[:-1]  # the last period is left out
        if len(fit) < 2:
            assert (k, 1) not in got
            continue
        sse, a, level = python_ses(fit, alphas)
        sigma = (sse / (len(fit) - 1)) ** 0.5
        for h in (1, 2):
            r = got[(k, h)]
            assert r.ano == 2000 + len(fit) - 1 + h
            assert abs(r.previsao - level) < 1e-9 and abs(r.alfa - a) < 1e-9
            half = 1.959963984540054 * sigma * (1 + (h - 1) * a * a) ** 0.5
            assert abs(r.superior - (level + half)) < 1e-6


def python_forecast(points, upto, horizon=3):
    """{year: (steps, forecast, half width)} from the points before the year ``upto``, gaps filled on a line."""
    known = sorted((p, v) for p, v in points.items() if p < upto)
    values = [v1 + (v2 - v1) / (p2 - p1) * (p - p1) for (p1, v1), (p2, v2) in zip(known, known[1:]) for p in range(p1, p2)]
    if not values:
        return {}
    values.append(known[-1][1])
    sse, a, level = python_ses(values, [round(0.1 * i, 1) for i in range(1, 10)])
    sigma = (sse / (len(values) - 1)) ** 0.5
    steps = range(1, upto + horizon - known[-1][0] + 1)
    return {known[-1][0] + h: (h, level, 1.959963984540054 * sigma * (1 + (h - 1) * a * a) ** 0.5) for h in steps}


def test_forecasts_and_their_backtest_match_python(spark):
    """Invented series with gaps, missing values, a revision, few points and none."""
    rng = random.Random(5)
    series = {(s, c): {y: rng.uniform(5, 9) for y in range(1999, 2014) if rng.random() < 0.7} for s in (1, 2) for c in range(4)}
    series |= {(3, 1): {2000: 1.0, 2005: 2.0}, (3, 2): {2001: 4.0}, (4, 1): {2000 + i: 7.0 for i in range(5)}}
    rows = [obs_row(i, s, c, str(y), v, T0) for i, (s, c, y, v) in enumerate((s, c, y, v) for (s, c), points in series.items() for y, v in points.items())]
    rows += [obs_row(9000, 1, 0, "2020", None, T0), obs_row(9001, 5, 1, "2020", None, T0), obs_row(9002, 4, 1, "2002", 1.0, T0 - dt.timedelta(days=1))]
    obs = spark.createDataFrame(rows, OBS_SCHEMA)

    found = {(r.serie_id, r.codigo, r.ano): (r.horizonte, r.previsao, r.superior - r.previsao) for r in forecast_series(obs).collect()}
    expected = {(*key, year): x for key, points in series.items() for year, x in python_forecast(points, max(points)).items()}
    assert found.keys() == expected.keys()
    assert all(x == pytest.approx(expected[key], abs=1e-9) for key, x in found.items())

    errors = {}
    for (s, _), points in series.items():
        for left_out in sorted(points)[1:]:
            last = points[max(p for p in points if p < left_out)]
            for year, (_, level, half) in python_forecast(points, left_out).items():
                if year >= left_out and year in points:
                    error = abs(points[year] - level)
                    errors.setdefault((s, year - left_out), []).append((error, abs(points[year] - last), error <= half))
    tested = {(r.serie_id, r.passo): tuple(r)[2:] for r in backtest_forecasts(obs).collect()}
    assert tested.keys() == errors.keys()
    for key, found in errors.items():
        assert tested[key] == pytest.approx((len(found), *(sum(x) / len(found) for x in zip(*found))), abs=1e-9)
    assert backtest(obs.limit(0).withColumn("ano", F.lit(1)), ["codigo"], "ano", "valor").collect() == []


def test_backtest_moves_the_history_once_unless_a_series_is_very_long(spark, monkeypatch):
    """Invented series: a place without a code, unreadable years, a repeated record and a later missing value."""
    rows = [obs_row(100 * c + y, 1, c or None, str(2000 + y), float(c + y * y % 7), T0) for c in range(3) for y in range(8)]
    rows += [rows[3], obs_row(900, 1, 1, "2004", None, T0 + dt.timedelta(days=1)), obs_row(901, 1, 1, "?", 5.0, T0), obs_row(902, 1, None, "?", 6.0, T0)]
    obs = spark.createDataFrame(rows, OBS_SCHEMA)

    def tested():
        found = backtest_forecasts(obs)
        plan = found._jdf.queryExecution().executedPlan().toString()
        return {(r.serie_id, r.passo): tuple(r)[2:] for r in found.collect()}, plan.count("Exchange hashpartitioning(")

    once, shuffles = tested()
    assert shuffles == 2  # of the history, and of the errors by series and years ahead
    monkeypatch.setattr(forecasts, "LONG_HISTORY", 5)
    merged_first, shuffles = tested()
    assert shuffles == 3 and once.keys() == merged_first.keys() == {(1, passo) for passo in range(4)}
    assert all(x == pytest.approx(merged_first[key]) for key, x in once.items())
    assert once[1, 0][0] == 6 + 5 + 6
    assert backtest_forecasts(obs.limit(0)).isEmpty()


def test_places_are_numbered_in_alphabetical_order(spark):
    """Invented names: accents and case matter only between names that are otherwise equal."""
    names = ["Água Boa", "agua boa", "Zé", "Açu", "Acre", "Bom Jesus", "Bom-Jesus", "Abaré", "Abare", "b"]
    places = spark.createDataFrame([(i, name, "XA", 11, None) for i, name in enumerate(names)], "municipio_id long, nome string, sigla_uf string, codigo_uf int, ano_instalacao int")
    found = [r.nome for r in sorted(collate_place_names(places).collect(), key=lambda r: r.posicao)]
    assert [n for n in found if n[0] in "AÁa"] == ["Abare", "Abaré", "Acre", "Açu", "agua boa", "Água Boa"]
    assert found[-1] == "Zé" and sorted(found) == sorted(names)


@pytest.mark.parametrize("region_size", [1000, 5])
def test_nearest_points_equal_brute_force(spark, region_size):
    dice = random.Random(5)
    places = {i: (float(dice.randrange(12)), dice.gauss(0, 1) if i % 3 else 0.0) for i in range(150)}  # ties and equal points
    places |= {i: (4.0, 0.0) for i in range(200, 240)} | {300: (1e6, -1e6)}
    points = spark.createDataFrame([(i, list(at), "x") for i, at in places.items()], "id long, place array<double>, other string")
    found = {}
    for row in nearest_points(points, 3, region_size).orderBy("distance", "other").collect():
        found.setdefault(row.id, []).append(row.other)
    assert found == {i: sorted(places.keys() - {i}, key=lambda j: (math.sqrt((at[0] - places[j][0]) ** 2 + (at[1] - places[j][1]) ** 2), j))[:3] for i, at in places.items()}


def test_nearest_points_with_few_others(spark):
    points = spark.createDataFrame([(1, [0.0]), (2, [3.0])], "id long, place array<double>")
    assert sorted(map(tuple, nearest_points(points, 5).collect())) == [(1, 2, 3.0), (2, 1, 3.0)]
    assert nearest_points(points.limit(1), 5).isEmpty() and nearest_points(points.limit(0), 5).isEmpty()
