"""What brings documents together is counted over the whole corpus."""

import os

from pyspark.sql import functions as F

from ledgerlens.llm import packing


def test_a_term_that_few_of_many_documents_share_brings_them_together(spark):
    # Made up for the test: 4 of 12,000 documents share a rare word.
    rare = F.when(F.col("id") % 3000 == 7, " zebra").otherwise("")
    documents = spark.range(0, 12_000, 1, 4).select(F.col("id").alias("doc_id"), F.concat(F.lit("the house"), rare).alias("text"))
    order = [r.doc_id for r in packing.related_together(documents, os.environ["TOKENIZER_DIR"]).select("doc_id").collect()]
    assert sorted(order) == list(range(12_000))
    places = sorted(order.index(doc_id) for doc_id in (7, 3007, 6007, 9007))
    assert places[-1] - places[0] == 3
