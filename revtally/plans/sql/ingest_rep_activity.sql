with ${parts/delivered_lines}
select * from activity_records
