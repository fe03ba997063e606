SELECT *, max(window_us) OVER () AS final_us
FROM rejections JOIN timeline USING (seq)
WHERE window_us IS NOT NULL
