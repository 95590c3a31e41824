"""Loaders on invented export lines, workbook cells and log rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sinopse.plans import loading
from sinopse.sources import exports, sheets
from sinopse.sources.current_table import merge_into_current, read_current_table
from sinopse.sources.plain_csv import read_plain_csv_exports

LINES_SCHEMA = "line_id bigint, caminho string, linha int, conteudo string, recebido_em timestamp_ntz"
D1 = dt.datetime(2024, 3, 1, 10, 0, 0)
D2 = dt.datetime(2024, 4, 1, 10, 0, 0)

# Invented files in the wide export layout.
FILES = {
    ("bases/Tema Um/tb_um.csv", D1): ["\ufeffTitulo", "Sigla;Código;Estado;2019;2020;", "XA;11;São Exemplo;8,5;;", "XB;12;Vale;1.5;7", "XA;11;São Exemplo;8,5;;"],
    ("bases/Tema Um/tb_dois.csv", D1): ["\ufeffTitulo\r", "sigla;CODIGO;Região;2021;\r", "RA;1;Norte;n/d;\r"],
    ("bases/Tema Um/tb_tres.csv", D1): ["\ufeffT", "Sigla;Código;Região;regiao;2021;", "RA;1;Norte;N;3;"],
    ("bases/Tema Um/tb_quatro.csv", D1): ["\ufeffT", "Sigla;Código;Brasil;2022;", "PX;0;País;1;"],
    ("bases/Tema Um/tb_quatro.csv", D2): ["\ufeffT", "Sigla;Código;Brasil;2022;2023;", "PX;0;País;2;3;"],
    ("bases/Bases Pontuais/tb_pop.csv", D1): ["sigla_uf,ano,populacao,populacao_economicamente_ativa", "XA,2019,10,", " xb ,2020,,4"],
    ("bases/Tema Um/tb_um.csv.bak", D1): ["x"],
    ("bases/leia.txt", D1): ["nota"],
}


def lines_df(spark, files=FILES):
    rows, i = [], 0
    for (path, when), content in files.items():
        for n, text in enumerate(content, start=1):
            i += 1
            rows.append((i, path, n, text, when))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_discover_sources(spark):
    got = {r.caminho: r for r in exports.discover_sources(lines_df(spark)).collect()}
    assert got["bases/Tema Um/tb_um.csv"].tabela == "tb_um" and got["bases/Tema Um/tb_um.csv"].motivo == "ok"
    assert got["bases/Bases Pontuais/tb_pop.csv"].motivo == "pasta_excluida"
    assert got["bases/Tema Um/tb_um.csv.bak"].motivo == "extensao" and got["bases/leia.txt"].tabela is None
    assert got["bases/Tema Um/tb_quatro.csv"].entregas == 2 and got["bases/Tema Um/tb_quatro.csv"].ultima_entrega == D2


def test_read_titled_csv_and_headers(spark):
    lines = lines_df(spark)
    fields = {(r.caminho, r.linha): r.campos for r in exports.read_titled_csv(lines).collect()}
    assert fields[("bases/Tema Um/tb_um.csv", 3)] == ["XA", "11", "São Exemplo", "8,5", ""]
    assert fields[("bases/Tema Um/tb_um.csv", 4)] == ["XB", "12", "Vale", "1.5", "7"]
    assert ("bases/Tema Um/tb_quatro.csv", 3) in fields and fields[("bases/Tema Um/tb_quatro.csv", 3)] == ["PX", "0", "País", "2", "3"]
    prof = {r.caminho: r for r in exports.header_profile(lines).collect()}
    assert prof["bases/Tema Um/tb_dois.csv"].ids == ["sigla", "codigo", "regiao"]
    assert prof["bases/Tema Um/tb_tres.csv"].colisao is True
    assert prof["bases/Tema Um/tb_quatro.csv"].anos == [2022, 2023]


def test_validate_and_quarantine(spark):
    lines = lines_df(spark)
    val = {r.tabela: r for r in exports.validate_wide_exports(lines).collect()}
    assert (val["tb_um"].linhas_dados, val["tb_um"].celulas, val["tb_um"].vazias, val["tb_um"].invalidas) == (3, 6, 2, 0)
    assert val["tb_dois"].resultado == "Erro" and val["tb_dois"].invalidas == 1
    assert val["tb_tres"].resultado == "Erro" and val["tb_tres"].colisao
    bad = [tuple(r) for r in exports.quarantine_bad_cells(lines).collect()]
    assert bad == [("bases/Tema Um/tb_dois.csv", 3, 2021, "RA", "1", "n/d")]


def test_deliveries_are_checked_without_moving_their_lines(spark):
    """Invented files with short, long, empty and missing lines, two headers, and none."""
    header = "Sigla;Código;Estado;2019;2020;"
    files = {("a/um.csv", D1): ["T", header, "XA;11;Um;1,5;2", "XA;11;Um;3", "", None, "XA;11;Um;;x;9", "XB;12;Um;7,5;8"], ("a/dois.csv", D1): ["T"], ("a/tres.csv", D1): ["T", None, "XA;11;Um;x"], ("a/quatro.csv", D1): ["T", header]}
    lines = lines_df(spark, files).unionByName(spark.createDataFrame([(99, "a/quatro.csv", 2, header, D1)], LINES_SCHEMA))
    split = exports.split_fields(lines)
    report = exports.check_deliveries(split, exports.parse_headers(split))
    assert {r.tabela: (r.linhas_dados, r.celulas, r.vazias, r.invalidas, r.colisao, r.resultado) for r in report.collect()} == {
        "um": (6, 12, 6, 1, False, "Erro"), "dois": (0, 0, 0, 0, False, "Sucesso"), "tres": (1, 0, 0, 0, False, "Sucesso"), "quatro": (0, 0, 0, 0, False, "Sucesso")}
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    (joined,) = [plan[i + 1] for i, line in enumerate(plan) if "Join LeftOuter" in line]
    assert ":- Aggregate" in joined  # counts of alike lines meet the headers


def test_tidy_rows_and_outcomes(spark):
    rows, outcomes = exports.tidy_wide_rows(lines_df(spark), F.lit(dt.date(2024, 5, 1)))
    got = sorted((r.tabela, r.sigla, r.codigo, r.local, r.ano, r.valor) for r in rows.collect())
    assert got == sorted([
        ("tb_um", "XA", 11, "São Exemplo", 2019, 8.5), ("tb_um", "XA", 11, "São Exemplo", 2020, None),
        ("tb_um", "XA", 11, "São Exemplo", 2019, 8.5), ("tb_um", "XA", 11, "São Exemplo", 2020, None),
        ("tb_um", "XB", 12, "Vale", 2019, 1.5), ("tb_um", "XB", 12, "Vale", 2020, 7.0),
        ("tb_quatro", "PX", 0, "País", 2022, 2.0), ("tb_quatro", "PX", 0, "País", 2023, 3.0),
    ], key=str)
    status = {r.tabela: r.resultado for r in outcomes.collect()}
    assert status == {"tb_um": "Sucesso", "tb_dois": "Erro", "tb_tres": "Erro", "tb_quatro": "Sucesso"}


def test_delivery_diff(spark):
    got = sorted(tuple(r) for r in exports.delivery_diff(lines_df(spark)).collect())
    assert got == [("bases/Tema Um/tb_quatro.csv", "0", 2022, "1", "2"), ("bases/Tema Um/tb_quatro.csv", "0", 2023, None, "3")]


def test_plain_csv(spark):
    got = sorted((r.sigla_uf, r.ano, r.populacao, r.populacao_economicamente_ativa) for r in read_plain_csv_exports(lines_df(spark)).collect())
    assert got == [(" xb ", 2020, None, 4), ("XA", 2019, 10, None)]


def test_conform_columns_missing_is_error(spark):
    df = spark.createDataFrame([("XA", 1)], "sigla_uf string, ano int")
    with pytest.raises(ValueError):
        loading.conformed_population(df)


# Invented workbook cells: header in row 1, columns in any order.
CELLS = [
    ("b1.xlsx", "Planilha1", 1, 1, "Valor "), ("b1.xlsx", "Planilha1", 1, 2, "SIGLA"), ("b1.xlsx", "Planilha1", 1, 3, "Ano"),
    ("b1.xlsx", "Planilha1", 1, 4, "Região"),
    ("b1.xlsx", "Planilha1", 2, 1, "10.5"), ("b1.xlsx", "Planilha1", 2, 2, "XA"), ("b1.xlsx", "Planilha1", 2, 3, "2020"),
    ("b1.xlsx", "Planilha1", 3, 2, "XB"), ("b1.xlsx", "Planilha1", 3, 3, "20x"),
    ("b1.xlsx", "Notas", 1, 1, "texto"),
    ("b2.xlsx", "Planilha1", 1, 1, "Sigla"), ("b2.xlsx", "Planilha1", 1, 2, "sigla"),
]


def cells_df(spark):
    rows = [(i, *c) for i, c in enumerate(CELLS)]
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows],
        "cell_id bigint, arquivo string, planilha string, linha int, coluna int, texto string",
    )


def test_sheet_rows_and_validation(spark):
    cells = cells_df(spark)
    got = sorted((r.arquivo, r.linha, r.sigla, r.ano, r.valor, r.regiao, r.codigo) for r in sheets.sheet_rows(cells).collect())
    assert got == [("b1.xlsx", 2, "XA", 2020, 10.5, None, None), ("b1.xlsx", 3, "XB", None, None, None, None)]
    val = {r.arquivo: r for r in sheets.validate_spreadsheets(cells).collect()}
    assert val["b1.xlsx"].colunas == ["valor", "sigla", "ano", "regiao"]
    assert (val["b1.xlsx"].linhas, val["b1.xlsx"].vazias, val["b1.xlsx"].invalidas, val["b1.xlsx"].valido) == (2, 1, 1, False)
    assert val["b2.xlsx"].colisao and val["b2.xlsx"].faltantes == ["ano", "valor"]
