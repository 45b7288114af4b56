with ${parts/delivered_lines}
select * from sponsorship_records
