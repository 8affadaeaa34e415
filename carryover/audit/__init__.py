"""Audit reports that reconcile row counts and monetary amounts before and after a migration."""
