"""dcflow: order, delivery, stock and warehouse analytics as Spark DataFrame jobs.

Modules:
  sources     read raw extracts with declared schemas; write tables atomically
  functions   column helpers (text, numbers, dates) and distributed statistics
  operators   cleaning, fact building, promotion, fulfillment, model, assignment
  plans       whole jobs and the named queries, each a function of (spark, path)
  streaming   incremental maintenance of the delivery timeline and the line fact
"""

__version__ = "0.1.0"
