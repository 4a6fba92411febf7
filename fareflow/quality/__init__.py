"""Data quality checks: constraints enforced before publishing Gold, post-load inspection, and feed audits."""
