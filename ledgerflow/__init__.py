"""Batch business-data processing on Spark DataFrames.

Staging loads for an ERP (customers, invoices, orders, products), company
master-data cleaning, rolling twelve-month revenue scored against breadth
and depth thresholds, CRM account tiering, company-match grading, plan
phasing, keyword routing of documents and small reports.

Every operator is a plain function over ``DataFrame``/``Column`` values, so
Catalyst plans each job as a whole: filters reach the Parquet scan, columns
are pruned, aggregates are split into partial and final steps, and joins pick
their strategy from runtime sizes under adaptive execution.
"""

__version__ = "0.1.0"
