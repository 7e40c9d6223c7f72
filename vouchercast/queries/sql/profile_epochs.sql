-- Registration times and birthdays as epoch seconds.
SELECT
    userid,
    CASE WHEN regexp_full_match(registration_time, '[0-9-]+ ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
        THEN epoch(readable_date(registered) + try_cast(right(registration_time, 8) AS TIME))::BIGINT
    END AS registration_epoch,
    greatest(coalesce(epoch(readable_date(birthday))::BIGINT, 2145916800), 172800) AS birthday_epoch
FROM (SELECT *, split_part(registration_time, ' ', 1) AS registered FROM user_profiles)
