"""Business pipelines composed from the operators: staging loads, revenue
scoring, customer master data, CRM accounts, company matching, documents and
reports.  Functions take and return DataFrames; reading and writing is left
to the caller (see ``ledgerflow.jobs``)."""
