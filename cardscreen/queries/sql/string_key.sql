SELECT line_no, row_key FROM project_ledger
