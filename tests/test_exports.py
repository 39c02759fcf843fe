"""Records over several lines against a reader that goes through the text character by character."""

import os
import random

import pytest

from taxflow.operators.records import csv_records, typed_records
from taxflow.plans import exports
from tests.conftest import data_root


def read_plainly(text):
    """Every record of a CSV text: first line, number of lines and fields."""
    records, fields, field, quoted, line, first = [], [], "", False, 0, 0
    i, at_start, seen = 0, True, False
    text += "\n"
    while i < len(text):
        c = text[i]
        if quoted:
            if text[i:i + 2] == '""':
                field, i = field + '"', i + 1
            elif c == '"':
                quoted = False
            elif c == "\n" and i == len(text) - 1:
                quoted = False
                continue
            else:
                field, line = field + c, line + (c == "\n")
        elif c == '"' and at_start:
            quoted = seen = True
        elif c in ",\n":
            fields, field, seen = fields + [field], "", seen or c == ","
            if c == "\n":
                if seen or fields != [""]:
                    records.append((first, line - first + 1, fields))
                fields, seen, line = [], False, line + 1
                first = line
        else:
            field += c
        at_start = not quoted and c in ",\n"
        i += 1
    return records


def expected(name, lines):
    def number(text):
        digits = text.lstrip("+-")
        return int(text) if digits.isascii() and digits.isdigit() and len(text) - len(digits) < 2 and -2**31 <= int(text) < 2**31 else None

    for n, (first, count, fields) in enumerate(read_plainly("\n".join(v[:-1] if v.endswith("\r") else v for v in lines))):
        f = [x or None for x in (fields + [""] * 6)[:6]]
        yield (name, n, first, count, f[0], f[1], *[number(x or "") for x in f[2:4]], f[4], number(f[5] or ""))


# Made-up files with quotes and line breaks in awkward places.
FILES = {
    "a": ['Texas,"Houston', 'Harris",5,2001,77036,10', "", 'Ohio,Oak 5" Creek,6,2001,1,9', '"Ohio","Oak""ton" East,7,2001,1,9'],
    "b": ['"a', "", '""', 'Texas,A,5,2001,1,10', '",b"c"', 'x,"', '"'],
    "c": ['x,"', '",y,"', '"z",1', "Texas,A,5,2001,1,10,more\r", ",", '""', '"open', "to the end"],
    "d": ["", ""],
}


@pytest.mark.parametrize("block", [1, 2, 3, 1000])
def test_records_of_awkward_files(spark, block):
    draw = random.Random(block)
    files = FILES | {f"r{i}": ["".join(draw.choices('a",', [3, 3, 1], k=draw.randrange(7))) for _ in range(draw.randrange(1, 12))] for i in range(150)}
    rows = [(name, n, v, "own") for name, lines in files.items() for n, v in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string, open string").repartition(3)
    found = typed_records(csv_records(lines, block)).collect()
    assert sorted(map(tuple, found), key=str) == sorted((r for n, v in files.items() for r in expected(n, v)), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_and_checks_of_exports(spark, folder):
    path = os.path.join(data_root(), folder)
    files = {}
    for r in spark.read.parquet(f"{path}/export_lines.parquet").orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r)
    records = {name: [(*r[:2], rows[r[2]].line_no, *r[3:]) for r in expected(name, [x.value for x in rows])] for name, rows in files.items()}
    found = sorted(map(tuple, exports.import_csv_export(spark, path).collect()), key=str)
    assert found == sorted((r for rows in records.values() for r in rows), key=str) and max(r[3] for r in found) > 1

    checks, last = [], None
    for name in sorted(files):
        states = [r[4] or "" for r in records[name]]
        falls = sum(b < a for a, b in zip(([last] if last is not None else []) + states, states if last is not None else states[1:]))
        bad = sum(not (r[9] is not None and 0 < r[9] < 25_000) for r in records[name])
        size = sum(len(r.value.encode()) + 1 for r in files[name])
        checks.append((name, size, len(states), *((states[0], states[-1]) if states else (None, None)), falls, bad))
        last = states[-1] if states else last
    result = exports.validate_export_files(spark, path)
    assert sorted(map(tuple, result.collect())) == checks
    verdicts = {r.check_name: r.observed for r in exports.export_verdicts(result).collect()}
    assert verdicts == {"size": sum(c[1] for c in checks), "sorted": sum(c[5] for c in checks), "range": sum(c[6] for c in checks)}


def test_records_across_file_splits(spark, tmp_dir):
    lines = [line for i in range(60) for line in (f'Ohio,"City {i}', '', f'County",{i},2001,1,10')]
    with open(f"{tmp_dir}/export.csv", "w", newline="") as out:
        out.write("".join(f"{line}\r\n" for line in lines))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "100b")
    found = sorted(exports.scan_csv_export(spark, tmp_dir).collect(), key=lambda r: r.record_no)
    spark.conf.set(key, before)
    assert [(r.record_no, r.first_line, r.n_lines, r.city, r.tax) for r in found] == [(i, 3 * i, 3, f"City {i}\n\nCounty", i) for i in range(60)]
