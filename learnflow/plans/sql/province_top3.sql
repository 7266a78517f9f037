-- uses: province_merge
SELECT row_number() OVER (ORDER BY num DESC, province)::INTEGER AS place, province, num
FROM province_merge
QUALIFY place <= 3
