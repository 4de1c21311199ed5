"""Multi-stage load plans: incremental marks, audited writes, silver and gold loads."""
