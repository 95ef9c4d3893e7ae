from readmeter.operators.numbering import Numbering
from readmeter.session import override_config
from tests.compare import assert_rows, collect_rows
from tests.made_up import make_df, make_uuid


def test_id_encoding_preserves_sort_order_and_round_trips(spark):
    ids = sorted(["", "B", "a", "é", *map(make_uuid, range(50))])
    pairs = [(raw_id, raw_id) for raw_id in [None, *reversed(ids), *ids]]
    df = make_df(spark, pairs, "key string, name string")
    with override_config(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbering = Numbering.of(df.select("key"))
    encoded = numbering.encode(df, "key")
    id_by_code = dict(collect_rows(encoded))
    assert id_by_code.pop(None) is None
    assert [id_by_code[code] for code in sorted(id_by_code)] == ids
    assert_rows(numbering.decode(encoded, "key"), pairs)
