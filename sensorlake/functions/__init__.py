"""Column expressions shared by the operators: topic filters, strict JSON checks,
calibration models, geometry, time parsing and the t-test p-value."""
