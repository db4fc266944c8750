"""Export files with headers of their own, on made-up lines."""

import datetime as dt

from kardia.plans.common import catalog
from kardia.sources.export_files import read_export_files


def test_each_file_binds_to_its_own_header(spark, sf0001, tmp_path):
    cat = catalog(spark, sf0001)
    names = [f.csv_header for f in cat.ordered()]
    values = {n: "" for n in names} | {
        cat.get("response_id").csv_header: "7", cat.get("collected_at").csv_header: "12/03/2020 15:33",
        cat.get("bmi").csv_header: "28.50", cat.get("diabetic").csv_header: '"No, ""borderline"""',
    }

    def lay_down(batch, name, columns, rows):
        folder = tmp_path / f"batch_id={batch}" / f"file_name={name}"
        folder.mkdir(parents=True)
        (folder / "data.txt").write_bytes("".join(line + "\n" for line in [",".join(columns), *rows]).encode())

    def line(columns):
        return ",".join(values[c] for c in columns)

    turned = [names[0], *reversed(names[1:])]
    lay_down(1, "a.csv", ["﻿" + names[0], *names[1:]], [line(names) + "\r", "", line(names), ",".join(names)])
    lay_down(2, "b.csv", turned, [line(turned), "too,short"])
    lay_down(3, "a.csv", names, [line(names)])
    found = read_export_files(spark, str(tmp_path), cat)
    rows = sorted((r.batch_id, r.response_id, r.bmi, r.diabetic, r.smoking, r.collected_at) for r in found.good.collect())
    one = (7, 28.5, 'No, "borderline"', None, dt.datetime(2020, 3, 12, 15, 33))
    assert rows == [(1, *one), (1, *one), (2, *one)]
    assert sorted((r.batch_id, r.reason) for r in found.bad.collect()) == [(1, "bad_response_id"), (2, "field_count")]
    assert [tuple(r) for r in found.skipped.collect()] == [(3, "a.csv", 1)]
