"""Reports over the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions.formats import elapsed_micros, elapsed_seconds, elapsed_seconds_exact, format_hms
from sinopse.sources.loadlog import ERROR, SUCCESS


def load_log_summary(log: DataFrame) -> DataFrame:
    """Per table: runs, errors, latest outcome and message, latest success."""
    latest = F.max(F.struct("dt_inicio_carga", "log_id", "resultado", "mensagem"))
    per = log.groupBy("nm_base").agg(
        F.count(F.lit(1)).alias("execucoes"),
        F.count(F.when(F.col("resultado") == ERROR, 1)).alias("erros"),
        latest.alias("__last"),
        F.max(F.when(F.col("resultado") == SUCCESS, F.col("dt_fim_carga"))).alias("ultimo_sucesso_fim"),
    )
    return per.select(
        "nm_base",
        "execucoes",
        "erros",
        F.col("__last.resultado").alias("ultimo_resultado"),
        "ultimo_sucesso_fim",
        F.col("__last.mensagem").alias("ultima_mensagem"),
    )


def error_class(message) -> F.Column:
    """First line of an error message, outer spaces removed."""
    first = F.regexp_extract(message, r"^([^\r\n]*)", 1)
    return F.when(message.isNotNull(), F.trim(first))


def load_error_summary(log: DataFrame) -> DataFrame:
    errors = log.where(F.col("resultado") == ERROR).withColumn("classe", error_class(F.col("mensagem")))
    return errors.groupBy("classe").agg(
        F.count(F.lit(1)).alias("erros"),
        F.count_distinct("nm_base").alias("tabelas"),
        F.min("dt_inicio_carga").alias("primeira"),
        F.max("dt_inicio_carga").alias("ultima"),
    )


def load_duration_by_table(log: DataFrame) -> DataFrame:
    ok = log.where(F.col("resultado") == SUCCESS).withColumn(
        "__s", elapsed_seconds_exact("dt_inicio_carga", "dt_fim_carga")
    )
    return ok.groupBy("nm_base").agg(
        F.count(F.lit(1)).alias("cargas"), F.avg("__s").alias("media"), F.max("__s").alias("maximo")
    )


def _python_elapsed_text(start, end) -> F.Column:
    """Elapsed time as Python writes a time delta with the fraction cut
    off: 'H:MM:SS', or 'N day(s), H:MM:SS' (negative days included)."""
    micros = elapsed_micros(start, end)
    days = F.floor(micros / F.lit(86_400_000_000))
    rest = F.floor((micros - days * 86_400_000_000) / F.lit(1_000_000))
    hms = format_hms(rest)
    unit = F.when(F.abs(days) == 1, F.lit(" day, ")).otherwise(F.lit(" days, "))
    return F.when(days == 0, hms).otherwise(F.concat(days.cast("string"), unit, hms))


def recompute_elapsed(log: DataFrame) -> DataFrame:
    seconds = elapsed_seconds("dt_inicio_carga", "dt_fim_carga")
    valid = F.col("dt_fim_carga") >= F.col("dt_inicio_carga")
    segundos = F.when(valid, seconds)
    return log.select(
        "log_id",
        segundos.alias("segundos"),
        format_hms(segundos).alias("decorrido"),
        (F.col("tempo_execucao") == _python_elapsed_text(F.col("dt_inicio_carga"), F.col("dt_fim_carga"))).alias("confere"),
    )


LOAD_LOG_SUMMARY_SQL = """SELECT nm_base, count(*) AS execucoes, count(*) FILTER (WHERE resultado = 'Erro') AS erros,
    arg_max(resultado, (dt_inicio_carga, log_id)) AS ultimo_resultado,
    max(dt_fim_carga) FILTER (WHERE resultado = 'Sucesso') AS ultimo_sucesso_fim,
    (SELECT l2.mensagem FROM load_history l2 WHERE l2.nm_base = l.nm_base
     ORDER BY l2.dt_inicio_carga DESC, l2.log_id DESC LIMIT 1) AS ultima_mensagem
FROM load_history l GROUP BY nm_base"""

LOAD_ERROR_SUMMARY_SQL = """SELECT classe, count(*) AS erros, count(DISTINCT nm_base) AS tabelas,
    min(dt_inicio_carga) AS primeira, max(dt_inicio_carga) AS ultima
FROM (SELECT *, trim(regexp_extract(mensagem, '^([^\\r\\n]*)', 1), ' ') AS classe FROM load_history WHERE resultado = 'Erro')
GROUP BY classe"""

LOAD_DURATION_BY_TABLE_SQL = """SELECT nm_base, count(*) AS cargas, avg(s) AS media, max(s) AS maximo
FROM (SELECT nm_base, (epoch_us(dt_fim_carga) - epoch_us(dt_inicio_carga)) / 1e6 AS s FROM load_history
      WHERE resultado = 'Sucesso') GROUP BY nm_base"""

RECOMPUTE_ELAPSED_SQL = """WITH d AS (SELECT log_id, tempo_execucao, epoch_us(dt_fim_carga) - epoch_us(dt_inicio_carga) AS us FROM load_history),
e AS (SELECT *, CASE WHEN us >= 0 THEN CAST(us // 1000000 AS BIGINT) END AS seg,
             CAST(floor(us / 86400000000) AS BIGINT) AS dd FROM d),
f AS (SELECT *, CAST(floor((us - dd * 86400000000) / 1000000) AS BIGINT) AS rest FROM e)
SELECT log_id, seg AS segundos,
    CASE WHEN seg IS NOT NULL THEN printf('%d:%02d:%02d', seg // 3600, (seg % 3600) // 60, seg % 60) END AS decorrido,
    tempo_execucao = (CASE WHEN dd = 0 THEN '' ELSE CAST(dd AS VARCHAR) || CASE WHEN abs(dd) = 1 THEN ' day, ' ELSE ' days, ' END END
        || printf('%d:%02d:%02d', rest // 3600, (rest % 3600) // 60, rest % 60)) AS confere
FROM f"""
