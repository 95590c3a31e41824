"""Reports whose values are worked out by hand or in Python, on invented tables."""

import datetime as dt

import pytest
from sinopse.plans import dashboard, indicator_table, states

T0 = dt.datetime(2024, 1, 1, 8)
PLACES = [(0, "pais", "PX", "País", None), (1, "regiao", "RA", "Norte   ", 1), (11, "estado", "XA", "São Um", 1), (12, "estado", "XB", "Vale", 1)]


@pytest.fixture(scope="module")
def territories(spark):
    return spark.createDataFrame(PLACES, "territorio_id long, nivel string, sigla string, nome string, codigo_regiao int")


def _tables(spark, series, values):
    """Catalogue and history from {serie_id: (tema, nivel, segmento)} and (serie_id, codigo, ano, valor)."""
    catalog = [(i, f"Tipo {i}", *member) for i, member in series.items()]
    sigla = {place[0]: place[2] for place in PLACES}
    obs = [(n, "t", s, sigla.get(c, "XA"), c, "Lugar", str(y), v, "2024-01-01", T0) for n, (s, c, y, v) in enumerate(values)]
    return (spark.createDataFrame(catalog, "serie_id long, tipo_indicador string, tema string, nivel string, segmento string"),
            spark.createDataFrame(obs, "obs_id long, tabela string, serie_id long, sigla string, codigo long, local string, ano string, valor double, data_carga string, carregado_em timestamp_ntz"))


def test_indicator_table_values(spark, territories):
    series = {1: ("analfabetismo", "estado", "total"), 2: ("analfabetismo", "pais", "total"), 3: ("analfabetismo", "pais", "homens"), 4: ("analfabetismo", "pais", "mulheres"),
              5: ("analfabetismo", "pais", "brancos"), 6: ("analfabetismo", "pais", "pretos_pardos"), 7: ("pobreza", "estado", "total"), 8: ("gini", "estado", "total"),
              9: ("despesa_educacao", "estado", "total"), 10: ("populacao", "estado", "total"), 11: ("pib", "estado", "total"), 12: ("analfabetismo", "regiao", "total")}
    values = [(1, 11, 2022, 8.0), (2, 0, 2022, 5.0), (3, 0, 2022, 5.5), (4, 0, 2022, 4.5), (5, 0, 2022, 3.0), (6, 0, 2022, 7.0), (7, 11, 2022, 20.0), (7, 11, 2021, 99.0),
              (8, 11, 2022, 0.5), (9, 11, 2022, 1000.0), (10, 11, 2021, 200.0), (11, 11, 2020, 30.0), (11, 11, 2023, 99.0), (12, 1, 2022, 6.0)]
    catalog, obs = _tables(spark, series, values)
    counts = spark.createDataFrame([(1, "XA", 1100001, 2022, 300, 1), (2, "XB", 1200001, 2022, 40, 1)], "registro_id long, sigla_uf string, codigo_municipio long, ano int, populacao long, populacao_economicamente_ativa long")
    found = {r.tipo_indicador: r.asDict() for r in indicator_table.build_indicator_table(obs, catalog, territories, counts).collect()}
    assert found.keys() == {f"Tipo {i}" for i in (1, 2, 3, 4, 5, 6, 12)}
    none = dict.fromkeys(indicator_table.INDICATOR_COLUMNS)
    every = none | {"ano": 2022, "data_carga": "2024-01-01", "data_referencia": dt.date(2022, 1, 1)}
    assert found["Tipo 1"] == every | {
        "sigla": "XA", "regiao": "Norte   ", "estado": "São Um", "valor": 8.0, "valor_pobreza": 20.0, "valor_indice_gini": 0.5, "valor_absoluto_disparidade": 150.0,
        "valor_despesa_educacao": 1000.0, "tipo_indicador": "Tipo 1", "valor_populacional": 300.0, "valor_pib": 30.0}
    segments = {"valor_anl_negros_prados": 7.0, "valor_anl_brancos": 3.0, "valor_anl_homem": 5.5, "valor_anl_mulher": 4.5, "valor_populacional": 340.0}
    assert found["Tipo 3"] == every | segments | {"sigla": "PX", "valor": 5.5, "tipo_indicador": "Tipo 3"}
    assert found["Tipo 12"] == every | {"sigla": "RA", "regiao": "Norte   ", "valor": 6.0, "tipo_indicador": "Tipo 12", "valor_populacional": 340.0}


def test_state_comparison_shows_the_chosen_measures(spark, territories):
    series = {i: (tema, "estado", "total") for i, tema in enumerate(("analfabetismo", "pobreza", "pib", "gini", "populacao", "despesa_educacao"))}
    catalog, obs = _tables(spark, series, [(i, 11, 2022, v) for i, v in enumerate((8.0, 20.0, 30.0, 0.5, 200.0, 1000.0))])
    x, size = {"1": 20.0, "2": 30.0, "3": 100.0, "4 ": 5.0}, {"1": 0.2, "2": 30.0, "3": 100.0, "4 ": 5.0}
    for choice in x:
        (row,) = states.state_comparison(obs, catalog, territories, choice, choice).collect()
        assert (row.taxa, row.eixo_x, row.tamanho, row.media_x) == (0.08, x[choice], size[choice], x[choice])


def test_preview_lists_only_changed_figures(spark, territories):
    series = {1: ("analfabetismo", "pais", "total"), 2: ("analfabetismo", "estado", "total")}
    catalog, obs = _tables(spark, series, [(1, 0, 2021, 6.0), (1, 0, 2022, 5.0), (2, 11, 2022, 8.0), (2, 12, 2022, 9.0)])

    def preview(when, *values):
        lines = ["T", "Sigla;Código;Estado;2022;", *(f"XA;{code};Um;{value};" for code, value in values)]
        lines = spark.createDataFrame([(i, "bases/Analfabetismo/tb_x.csv", i, line, when) for i, line in enumerate(lines, 1)], "line_id long, caminho string, linha int, conteudo string, recebido_em timestamp_ntz")
        return {tuple(r)[:6]: (r.antes, r.depois) for r in dashboard.preview_delivery_impact(lines, obs, catalog, territories).collect()}

    assert preview(T0 - dt.timedelta(days=1), (11, "7"), (12, "7")) == {}
    assert preview(T0 + dt.timedelta(days=1), (11, "8"), (12, "9")) == {}
    found = preview(T0 + dt.timedelta(days=1), (11, "4"), (12, ""))
    assert found["state_heat_table", "total", 11, 2022, "taxa", "alterada"] == (0.08, 0.04)
    assert found["state_comparison", "total", 12, 2022, "taxa", "alterada"] == (0.09, None)
    assert {key[0] for key in found} == {"state_heat_table", "state_comparison"}
