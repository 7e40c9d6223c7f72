-- Each distinct receipt's scaled features as 31 daily steps, oldest first.
-- uses: minmax_scale
SELECT
    * EXCLUDE (scaled),
    [
        [scaled[8 + n]] || scaled[39 + 5 * n : 43 + 5 * n] || scaled[1:7] || scaled[194:196]
        FOR n IN range(30, -1, -1)
    ] AS days
FROM minmax_scale
