-- Each minority row's five nearest minority rows, by comparing all of them. For small inputs only.
-- uses: rare_target_rows
WITH minority AS (
    FROM rare_target_rows QUALIFY label = (avg(label) OVER (PARTITION BY target) <= 0.5)::INT
),
compared AS (
    SELECT target, a.id, b.id AS other, list_distance(a.features, b.features) AS distance
    FROM minority a JOIN minority b USING (target)
    WHERE a.id <> b.id
)
SELECT
    target, id.*,
    row_number() OVER (PARTITION BY target, id ORDER BY distance, other)::INT AS neighbour_rank,
    other.userid AS neighbour_userid,
    other.promotionid_received AS neighbour_promotionid,
    other.voucher_code_received AS neighbour_code,
    other.voucher_received_time AS neighbour_time,
    distance
FROM compared
QUALIFY neighbour_rank <= 5
