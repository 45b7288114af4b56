select * from (${reconcile_sources_all})
where reconciliation_status not in ('Reconciled', 'Revenue missing')
