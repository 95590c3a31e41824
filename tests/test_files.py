"""Loading invented CSV files from a folder."""

import os
import random

from sinopse.sources import files
from sinopse.sources.locale_csv import read_locale_csv, write_locale_csv


def write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_large_files_are_read_by_many_tasks(spark, scratch):
    """Invented files cut into blocks of 64 bytes, with empty, long and repeated lines and lone carriage returns."""
    rng = random.Random(1)
    texts = {f"d {i}/f+{i}.csv": [rng.choice(("", "a;b", "é" * 90, "same", "x\r", "a\rb", str(n))) for n in range(200)] + ["end"] for i in range(3)}
    texts |= {"one.csv": ["only"], "two.csv": ["", "", "third"]}
    for name, lines in texts.items():
        write(f"{scratch}/in/{name}", "\n".join(lines) + ("\n" if "d" in name else ""))
    write(f"{scratch}/in/none.csv", "")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        assert spark.read.text(f"{scratch}/in/d 1").rdd.getNumPartitions() > 20
        found = files.read_lines(spark, f"{scratch}/in").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    expected = {(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)}
    assert len(found) == len(expected) and {(r.caminho, r.linha, r.conteudo) for r in found} == expected


def test_every_double_comes_back_from_locale_csv(spark, scratch):
    values = [3e-20, 1.2345678e-15, 0.0012345678901234567, 48213.07, 1e300, -0.0, 5e-324, 12345678.0, None, float("inf")]
    write_locale_csv(spark.createDataFrame(list(enumerate(values)), "i int, v double"), f"{scratch}/csv")
    back = read_locale_csv(spark, f"{scratch}/csv", "i int, v string", ["v"]).collect()
    assert [repr(r.v) for r in sorted(back)] == [repr(v) for v in values]
