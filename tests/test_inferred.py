"""Tables of documents whose fields change and clash between appends."""

import json

from turnout.sources.inferred import append_documents, read_documents


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def report(df):
    return {r.path: (r.type, r.filled) for r in df.collect()}


FIRST = [
    '{"id": 1, "n": 2, "tags": [{"k": "a"}, {"k": null}, {}], "Case": 1, "case": "x", "none": null, "e": {}, "big": 9223372036854775808}',
    ' \t{"id": 2, "n": 2.5, "tags": [], "at": {"x": 1, "y": [1, [2]]}}\r\n', '{"id": 2, "n": 2}', '{"id": 2, "n": 2}',
    "[1]", "3", "", None, '{"id": 1', '{"id": NaN}', '{"id": 1} {"id": 2}',
]


def test_fields_change_and_clash(spark, tmp_path):
    path = str(tmp_path / "table")
    found = report(append_documents(lines(spark, *FIRST), path))
    assert found == {
        "id": ("long", 4), "n": ("double", 4), "tags": ("array", 2), "tags[]": ("object", 3), "tags[].k": ("string", 1), "Case": ("long", 1),
        "case": ("string", 1), "none": ("string", 0), "e": ("object", 1), "big": ("double", 1), "at": ("object", 1), "at.x": ("long", 1),
        "at.y": ("array", 1), "at.y[]": ("string", 2),
    }
    rows = read_documents(spark, path)
    assert rows.count() == 4 and sorted(r.n for r in rows.collect()) == [2.0, 2.0, 2.0, 2.5]
    assert [r["at"].y for r in rows.where("at is not null").collect()] == [["1", "[2]"]]
    assert rows.where("Case = 1").first()["case_2"] == "x"

    doubled = report(append_documents(lines(spark, *reversed(FIRST)), path))
    assert doubled == {p: (t, 2 * n) for p, (t, n) in found.items()} and read_documents(spark, path).count() == 8

    changed = report(append_documents(lines(spark, '{"id": "three", "at": 5, "new": true}'), path))
    assert changed["id"] == ("string", 9) and changed["at"] == ("string", 3) and changed["new"] == ("boolean", 1) and "at.x" not in changed
    rows = read_documents(spark, path).collect()
    assert sorted(r.id for r in rows) == ["1", "1", *["2"] * 6, "three"]
    assert sorted(json.dumps(json.loads(r["at"])) for r in rows if r["at"]) == ["5", *['{"x": 1, "y": [1, [2]]}'] * 2]


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "table")
    assert append_documents(lines(spark, "x", None), path).count() == 0 and read_documents(spark, path).count() == 0
    assert report(append_documents(lines(spark, '{"a": 1}'), path)) == {"a": ("long", 1)} and read_documents(spark, path).count() == 1
