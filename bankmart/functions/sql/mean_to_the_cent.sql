(
    sign(sum($x)) * ((abs(sum($x) * 200)::HUGEINT + count($x)) // (2 * nullif(count($x), 0)))::BIGINT
    * 0.01
)::DECIMAL(12, 2)
