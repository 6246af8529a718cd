"""Request digest engine on Spark.

Turns equipment-request line items, landed as tables or decoded from many
spreadsheets, into one status digest per requester: it finds the real data
sheet in each workbook, filters and groups the lines, resolves requesters to
addresses through exact, partial and address-book matches, keeps the address
mapping up to date, computes per-requester analytics and writes rendered
digests to an outbox table that a separate system delivers.

Every operator is a ``DataFrame -> DataFrame`` function; the ``plans`` package
holds the end-to-end jobs and the named queries built from them.
"""

__version__ = "0.1.0"
