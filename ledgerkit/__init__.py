"""ledgerkit: supplier billing feeds to general-ledger journals on Spark.

Card statements, hotel invoices and hotel expense receipts arrive as
semicolon-separated exports. ledgerkit reads them (as files or as line
tables), normalises amounts, dates and project codes, codes every line with
an account, activity and tax code, and books payable, tax and expense
postings, with review reports, validation checks, export and streaming
maintenance of the journals.
"""
