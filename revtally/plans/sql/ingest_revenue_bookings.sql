with ${parts/delivered_lines}
select *, (close_date - create_date)::int as deal_age_days from deal_records
