"""Landing files whose fields change over time; all lines are made up for the test."""

from __future__ import annotations

from tillhouse.streaming import evolving

DECLARED = "id string, price double, at timestamp"


def test_fields_join_and_misfits_are_kept(spark, tmp_path):
    zone = tmp_path / "zone"
    zone.mkdir()

    def run():
        return evolving.ingest(
            spark, str(zone), str(tmp_path / "table"), str(tmp_path / "checkpoint"), str(tmp_path / "schema"), DECLARED
        )

    (zone / "1.json").write_text('{"id":"a","price":1}\n\n{"id":"b","price":null}\n')
    assert sorted(run().columns) == ["id", "misfits", "price"]
    (zone / "2.json").write_text(
        '{"id":7,"price":"none","paid":true,"note":"x","n":2}\n{"id":"d","ID":"e","paid":"no","n":3.5}\n{"id":"f\n'
    )
    (zone / "3.json").write_text('{"id":"g","price":"2.5","misfits":"own"}\n')
    run()
    (zone / "4.json").write_text('{"id":"h","n":"many"}\n')
    table = run()
    assert dict(table.dtypes) == {
        "id": "string", "price": "double", "paid": "string", "note": "string", "n": "double", "misfits": "array<string>",
    }
    found = {tuple(r) for r in table.selectExpr("id", "price", "paid", "note", "n", "array_join(misfits, ';')").collect()}
    assert found == {
        ("a", 1.0, None, None, None, None),
        ("b", None, None, None, None, None),
        ("7", None, "true", "x", 2.0, "price=none"),
        ("d", None, "no", None, 3.5, "ID=e"),
        (None, None, None, None, None, '{"id":"f'),
        ("g", 2.5, None, None, None, "misfits=own"),
        ("h", None, None, None, None, "n=many"),
    }
    stored = sorted(str(p) for p in (tmp_path / "table").iterdir())
    assert run().count() == 7
    assert sorted(str(p) for p in (tmp_path / "table").iterdir()) == stored
