-- Food so far, in all and per guest, against its usual level.
-- uses: category_quantities, tickets_so_far, food_baseline
SELECT store_id, as_of,
       food_kg, food_kg_avg,
       ['down', 'flat', 'up'][2 + sign(food_kg - food_kg_avg)] AS food_direction,
       food_per_person, food_per_person_avg,
       ['down', 'flat', 'up'][2 + sign(food_per_person - food_per_person_avg)] AS per_person_direction
FROM (
    SELECT store_id, as_of, food_kg,
           coalesce(food_kg_avg, 0) AS food_kg_avg,
           coalesce(((food_kg * 2000)::HUGEINT + sign(food_kg) * abs(tickets)) // nullif(2 * tickets, 0) * 0.001, 0)
               ::DECIMAL(18, 3) AS food_per_person,
           coalesce(food_per_person_avg, 0) AS food_per_person_avg
    FROM category_quantities JOIN tickets_so_far USING (store_id, as_of) JOIN food_baseline USING (store_id, as_of)
)
