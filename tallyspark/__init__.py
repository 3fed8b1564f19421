"""tallyspark: declarative bank metrics and order-ledger reconciliation on Spark DataFrames.

Two families of jobs live here:

* **Metrics.** Daily multi-tenant extracts are mapped into typed fact tables whose
  dimension columns (dates, birth dates, area codes, plain codes) are expanded into
  struct attributes, widened by star joins, filtered by named predicates combined in
  boolean expressions, aggregated into daily metrics, rolled up over calendar periods
  and combined by formulas.
* **Reconciliation.** Folders of shipment, settlement and claim spreadsheets are
  matched by normalised order number to find unsettled shipments, unshipped
  settlements and the supplier behind each claim.

Every operator takes and returns DataFrames and is planned by Catalyst.
"""

__all__ = ["session", "specs"]
