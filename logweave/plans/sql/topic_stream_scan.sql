-- Distinct records of topic payroll, all log columns.
SELECT DISTINCT * FROM log_records WHERE topic = 'payroll'
