"""DataFrame -> DataFrame operators, grouped by the kind of record they work on.

``traffic``, ``text``, ``cards``, ``orders``, ``graph``, ``weblog``, ``urls``, ``videos`` and
``models`` hold the jobs; ``ordering`` (positions and top-k), ``distinct`` (sketched distinct
counts), ``joins`` (size-checked broadcast) and ``rows`` (filters after a parse) are shared.
"""
