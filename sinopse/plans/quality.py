"""Data-quality views of the loaded-row history: double ingests,
revisions, per-series counts and place-name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import name_key, trim_label
from sinopse.functions.formats import elapsed_seconds
from sinopse.operators.current import KEY, current_observations, select_series, year_from_text
from sinopse.operators.ordering import dense_position
from sinopse.plans._sql import with_current


def double_ingest_report(obs: DataFrame) -> DataFrame:
    """Per tidy table: rows, distinct records, surplus rows and records
    ingested more than once."""
    per_record = obs.groupBy("tabela", "obs_id").agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("tabela").agg(
        F.sum("n").alias("linhas"),
        F.count(F.lit(1)).alias("registros"),
        (F.sum("n") - F.count(F.lit(1))).alias("repetidas"),
        F.count(F.when(F.col("n") > 1, 1)).alias("registros_repetidos"),
    )


def revision_audit(obs: DataFrame) -> DataFrame:
    """Keys loaded under two or more records: first and current value.

    Rows are hash-partitioned once by the key; the per-record de-duplication
    and the per-key summary both reuse that partitioning.
    """
    rows = obs.withColumn("ano", year_from_text("ano")).repartition(*KEY)
    records = rows.groupBy(*KEY, "obs_id").agg(
        F.max("carregado_em").alias("carregado_em"), F.max("valor").alias("valor")
    )
    load = F.struct("carregado_em", "obs_id", "valor")
    per_key = records.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("cargas"), F.min(load).alias("first"), F.max(load).alias("cur")
    )
    audited = per_key.where(F.col("cargas") >= 2)
    return audited.select(
        *KEY,
        "cargas",
        F.col("first.valor").alias("primeiro_valor"),
        F.col("first.carregado_em").alias("primeiro_em"),
        F.col("cur.valor").alias("atual_valor"),
        F.col("cur.carregado_em").alias("atual_em"),
        (~F.col("first.valor").eqNullSafe(F.col("cur.valor"))).alias("mudou"),
        F.floor(elapsed_seconds("first.carregado_em", "cur.carregado_em") / 86400).cast("int").alias("dias"),
    )


def series_counts(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogue series: current rows, non-missing values, places, sum
    and year range. Empty series get zero counts."""
    cur = current_observations(obs, catalog, cluster_by=("serie_id", "codigo"), payload=("valor",))
    stats = cur.groupBy("serie_id").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count("valor").alias("valores"),
        F.count_distinct("codigo").alias("locais"),
        F.sum("valor").alias("soma"),
        F.min("ano").alias("ano_min"),
        F.max("ano").alias("ano_max"),
    )
    joined = catalog.select("serie_id", "tipo_indicador").join(stats, "serie_id", "left")
    return joined.select(
        "serie_id",
        trim_label("tipo_indicador").alias("tipo_indicador"),
        F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas"),
        F.coalesce("valores", F.lit(0)).cast("long").alias("valores"),
        F.coalesce("locais", F.lit(0)).cast("long").alias("locais"),
        "soma",
        "ano_min",
        "ano_max",
    )


def observation_counts_by_series(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    return series_counts(obs, catalog)


def rank_series_by_rows(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue series ordered by their count of current rows, ascending;
    ties by label (code-point order), then by id."""
    counts = series_counts(obs, catalog).select("serie_id", F.col("tipo_indicador").alias("rotulo"), "linhas")
    ranked = dense_position(counts, ["linhas", "rotulo", "serie_id"])
    return ranked.select("serie_id", "rotulo", "linhas", F.col("posicao").cast("int"))


def normalize_place_names(obs: DataFrame) -> DataFrame:
    """Every delivered spelling of a place name with its comparison key."""
    counts = obs.groupBy("local").agg(F.count(F.lit(1)).alias("linhas"))
    return counts.select("local", name_key("local").alias("chave"), "linhas")


def name_consistency(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per municipality: its name when all current rows agree, else a flag."""
    cur = current_observations(obs, select_series(catalog, nivel="municipio"), payload=("local",))
    spellings = cur.groupBy("codigo", "local").agg(F.count(F.lit(1)).alias("n"))
    per_place = spellings.groupBy("codigo").agg(
        F.count(F.lit(1)).alias("variantes"),
        F.max("local").alias("__any"),
        F.count_distinct(name_key("local")).alias("variantes_chave"),
    )
    return per_place.select(
        "codigo",
        F.when(F.col("variantes") == 1, F.col("__any")).alias("nome"),
        "variantes",
        (F.col("variantes") > 1).alias("divergente"),
        "variantes_chave",
    )


DOUBLE_INGEST_REPORT_SQL = """SELECT tabela, count(*) AS linhas, count(DISTINCT obs_id) AS registros,
    count(*) - count(DISTINCT obs_id) AS repetidas,
    (SELECT count(*) FROM (SELECT obs_id FROM observations o2 WHERE o2.tabela = o.tabela
                           GROUP BY obs_id HAVING count(*) > 1)) AS registros_repetidos
FROM observations o GROUP BY tabela"""

REVISION_AUDIT_SQL = """WITH d AS (SELECT DISTINCT obs_id, serie_id, codigo, TRY_CAST(TRIM(ano, ' ') AS INTEGER) AS ano,
                               valor, carregado_em FROM observations),
r AS (SELECT *, row_number() OVER (PARTITION BY serie_id, codigo, ano ORDER BY carregado_em, obs_id) AS f,
             row_number() OVER (PARTITION BY serie_id, codigo, ano ORDER BY carregado_em DESC, obs_id DESC) AS c,
             count(*) OVER (PARTITION BY serie_id, codigo, ano) AS cargas FROM d)
SELECT a.serie_id, a.codigo, a.ano, a.cargas, a.valor AS primeiro_valor, a.carregado_em AS primeiro_em,
       b.valor AS atual_valor, b.carregado_em AS atual_em, a.valor IS DISTINCT FROM b.valor AS mudou,
       CAST(floor((epoch_us(b.carregado_em) - epoch_us(a.carregado_em)) / 86400000000) AS INTEGER) AS dias
FROM r a JOIN r b ON a.serie_id = b.serie_id AND a.codigo = b.codigo AND a.ano IS NOT DISTINCT FROM b.ano
WHERE a.f = 1 AND b.c = 1 AND a.cargas >= 2"""

OBSERVATION_COUNTS_BY_SERIES_SQL = with_current(
    """st AS (SELECT serie_id, count(*) AS linhas, count(valor) AS valores, count(DISTINCT codigo) AS locais,
               sum(valor) AS soma, min(ano) AS ano_min, max(ano) AS ano_max FROM current_rows GROUP BY serie_id)"""
) + """SELECT s.serie_id, rtrim(s.tipo_indicador, ' ') AS tipo_indicador, coalesce(linhas, 0) AS linhas,
    coalesce(valores, 0) AS valores, coalesce(locais, 0) AS locais, soma, ano_min, ano_max
FROM series_catalog s LEFT JOIN st USING (serie_id)"""

RANK_SERIES_BY_ROWS_SQL = with_current(
    "st AS (SELECT serie_id, count(*) AS linhas FROM current_rows GROUP BY serie_id)",
    """b AS (SELECT s.serie_id, rtrim(s.tipo_indicador, ' ') AS rotulo, coalesce(st.linhas, 0) AS linhas
          FROM series_catalog s LEFT JOIN st USING (serie_id))""",
) + """SELECT serie_id, rotulo, linhas,
    CAST(row_number() OVER (ORDER BY linhas, rotulo COLLATE "binary", serie_id) AS INTEGER) AS posicao FROM b"""

NAME_CONSISTENCY_SQL = with_current(
    """m AS (SELECT c.* FROM current_rows c JOIN series_catalog s USING (serie_id) WHERE s.nivel = 'municipio')"""
) + """SELECT codigo, CASE WHEN count(DISTINCT local) = 1 THEN max(local) END AS nome,
    count(DISTINCT local) AS variantes, count(DISTINCT local) > 1 AS divergente,
    count(DISTINCT name_key(local)) AS variantes_chave
FROM m GROUP BY codigo"""

NORMALIZE_PLACE_NAMES_SQL = """SELECT local, name_key(local) AS chave, count(*) AS linhas
FROM observations GROUP BY local"""
