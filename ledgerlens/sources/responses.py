"""Raw response texts of JSON-RPC nodes, sorted into usable ones and failures.

A response is usable if it is one JSON object whose ``result`` is an object, for a block, or a list, for
logs. Nodes also answer with errors, null results, HTML pages, texts cut off midway or nothing at all;
those keep the request, with a reason, so that it can be sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.hexcodec import hex_to_long
from ledgerlens.operators.decode import block_bucket

BLOCK_METHOD = "eth_getBlockByNumber"
LOGS_METHOD = "eth_getLogs"
# The type that each method's result must have, as Spark describes it.
RESULT_TYPES = {BLOCK_METHOD: "OBJECT", LOGS_METHOD: "ARRAY"}
_SHOWN = 60


def judged_responses(responses: DataFrame) -> DataFrame:
    """(request_id, method, block_number, body, defect): what is wrong with each response, NULL if it is usable."""
    # In brackets, whatever follows the first value makes the text invalid or the list longer.
    parsed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    part = lambda path, kind: F.try_variant_get(parsed, path, kind)
    found = F.coalesce(F.schema_of_variant(part("$[0].result", "variant")), F.lit("nothing"))
    wanted = F.lit(None).cast("string")
    for method, kind in RESULT_TYPES.items():
        wanted = F.when(F.col("method") == method, F.lit(kind)).otherwise(wanted)
    defect = (F.when(F.coalesce(F.trim("body"), F.lit("")) == "", F.lit("response is empty"))
              .when(parsed.isNull() | part("$[1]", "variant").isNotNull(),
                    F.concat(F.lit("response is no JSON: "), F.left("body", F.lit(_SHOWN))))
              .when(wanted.isNull(), F.lit("method is unknown"))
              .when(part("$[0].error", "variant").isNotNull() & (found == "nothing"),
                    F.concat(F.lit("node answered with an error: "), F.coalesce(part("$[0].error.message", "string"), F.lit("no message"))))
              .when(~F.startswith(found, wanted), F.concat(F.lit("result is "), F.left(found, F.lit(_SHOWN)))))
    return responses.select(F.col("requestId").alias("request_id"), "method",
                            hex_to_long(F.col("blockNumber")).alias("block_number"), "body", defect.alias("defect"))


def _results(judged: DataFrame, method: str, kind: str) -> DataFrame:
    return judged.where((F.col("method") == method) & F.col("defect").isNull()).select(
        F.from_json("body", f"result {kind}")["result"].alias("result"))


def blocks_of(judged: DataFrame) -> DataFrame:
    """The blocks of all usable responses, as they would have landed."""
    return _results(judged, BLOCK_METHOD, schemas.RAW_BLOCK.simpleString()).select("result.*")


def logs_of(judged: DataFrame) -> DataFrame:
    """The logs of all usable responses, as they would have landed."""
    return _results(judged, LOGS_METHOD, f"array<{schemas.RAW_LOG.simpleString()}>").select(F.inline("result"))


def response_rejects(judged: DataFrame) -> DataFrame:
    """Failed responses as rows of the ``rejects`` table, named by their request."""
    return judged.where("defect IS NOT NULL").select(
        F.lit("response").alias("source"), "block_number", F.lit(None).cast("int").alias("record_index"),
        F.col("request_id").alias("tx_hash"), F.col("defect").alias("reason"),
        block_bucket(F.col("block_number")).alias("block_bucket")).distinct()
