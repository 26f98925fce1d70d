"""ledgerlens: Spark-native analytics for Ethereum transactions and token transfers.

Raw block and event-log responses (JSON-RPC shape, hex quantities) are decoded into
exact-decimal ``transactions`` and ``token_transfers`` tables, in batch or with
Structured Streaming, and a set of DataFrame operators labels known entities, ranks
and profiles wallets, traces funds across hops, and raises whale alerts.
"""

__version__ = "0.1.0"
