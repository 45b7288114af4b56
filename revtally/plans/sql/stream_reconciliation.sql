select account_id, revenue_in_sponsorship, revenue_in_bookings, reconciliation_status
from (${reconcile_sources_all})
where account_id is not null
