"""Supply-chain analytics on Spark.

Order, inventory, shipment, event-bus and audit-trail jobs expressed as
DataFrame plans. Every operator takes DataFrames and returns a DataFrame,
answers for every customer, carrier, stock position or series at once, and
leaves physical planning to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
