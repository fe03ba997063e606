-- Each timed rejection with each of its ten windows, whether still open or not.
SELECT r.*, (window_us // 2000000 - back) * 2000000 AS start_us, start_us + 20000000 AS end_us
FROM timed_rejections r, range(10) hops(back)
