"""tessera: a PySpark library for a dimensional warehouse and the analytics on top of it.

Modules:

* ``sources`` – reading landed CSV files with file lineage, reading and publishing tables.
* ``functions`` – Column expressions: safe and strict parsing, calendar arithmetic, keys.
* ``operators`` – DataFrame operators: merges, Type 2 history, surrogate keys, ranking,
  data-quality checks and masking.
* ``warehouse`` – the food-delivery warehouse: stage → clean → dimensions → fact → KPIs.
* ``streaming`` – file-at-a-time loading with checkpoints and the incremental fact.
* ``sales``, ``music``, ``supply``, ``housing``, ``hr``, ``marketing`` – analytical suites.
* ``plans`` – helpers that inspect physical plans (UDFs, cartesian products, scans).
"""

__version__ = "0.1.4"
