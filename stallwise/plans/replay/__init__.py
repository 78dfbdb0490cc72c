"""Replay requests of every kind in strict ``seq`` order without processing them row by row.

Request kinds have cyclic dependencies: deletes determine who can shop, and shopping determines what can be
deleted; a checkout empties a cart and reduces stock, and both affect the next checkout. However, each request
depends only on earlier ones, so the replay uses fixed-point iteration. It assumes outcomes for the requests that
close a cycle, derives everything else in parallel, and re-evaluates those requests. Each iteration corrects the
earliest wrong assumption, and the fixed point equals the result of serial execution.

- ``crowding`` bounds the row count per id, so that passes check for hot keys only where skew is possible.
- ``registry`` resolves which customers, sellers, categories and products exist at each point in the log.
- ``trading`` computes carts, stock, checkouts and imports for those entities.
- ``retries`` avoids expanding a cart's items on every repeated checkout attempt.
- ``settling`` matches each settlement to the payment it completes.
- ``job`` iterates ``registry`` and ``trading`` until the deletes converge, then writes the tables.
"""
