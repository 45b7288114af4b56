with keyed (table_name, key_id, key_date, row_count, versions) as (
    select 'revenue_bookings', deal_id::varchar, null::date, count(*), count(distinct t)
    from revenue_bookings t group by deal_id
    union all
    select 'commission_quota', rep_id, quota_month, count(*), count(distinct t)
    from commission_quota t group by rep_id, quota_month
    union all
    select 'forecasting_data', rep_id, forecast_month, count(*), count(distinct t)
    from forecasting_data t group by rep_id, forecast_month
    union all
    select 'booked_accounts', account_id, null, count(*), count(distinct t)
    from booked_accounts t group by account_id
)
select *, if(versions = 1, 'repeated', 'conflicting') as kind from keyed where row_count > 1
