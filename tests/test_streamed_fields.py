"""Streams over landed blocks hold no more of a block than ingestion decodes."""

from ledgerlens.schemas import RAW_BLOCK
from ledgerlens.streaming import ingest


def test_call_data_stays_out_of_micro_batches(spark, tmp_path, monkeypatch):
    # Made up for the test.
    transaction = ("0xA1", "0xB1", "0xC1", "0x1", "0x2", "0x0", "0x0", "0x" + "ab" * 1000)
    spark.createDataFrame([("0x10", "0xD1", "0xD0", "0x5", [transaction])], RAW_BLOCK).write.parquet(f"{tmp_path}/blocks")
    seen = []
    monkeypatch.setattr(ingest, "process_block_batch", lambda store, batch: seen.extend(batch.collect()))
    ingest.start_block_ingestion(spark, f"{tmp_path}/blocks", None, f"{tmp_path}/checkpoint",
                                 trigger={"availableNow": True}).awaitTermination()
    assert [t.asDict() for row in seen for t in row.transactions] == [
        {"hash": "0xA1", "from": "0xB1", "to": "0xC1", "value": "0x1", "gasPrice": "0x2"}]
