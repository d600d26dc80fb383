SELECT area_id, key, year, suspects, (age_under_6::BIGINT + age_6_8::BIGINT + age_8_10::BIGINT + age_10_12::BIGINT + age_12_14::BIGINT + age_14_16::BIGINT + age_16_18::BIGINT + age_18_21::BIGINT + age_21_23::BIGINT + age_23_25::BIGINT + age_25_30::BIGINT + age_30_40::BIGINT + age_40_50::BIGINT + age_50_60::BIGINT + age_60_plus::BIGINT) AS band_sum, (age_under_6::BIGINT + age_6_8::BIGINT + age_8_10::BIGINT + age_10_12::BIGINT + age_12_14::BIGINT + age_14_16::BIGINT + age_16_18::BIGINT + age_18_21::BIGINT + age_21_23::BIGINT + age_23_25::BIGINT + age_25_30::BIGINT + age_30_40::BIGINT + age_40_50::BIGINT + age_50_60::BIGINT + age_60_plus::BIGINT) - suspects AS difference
FROM panel WHERE (age_under_6::BIGINT + age_6_8::BIGINT + age_8_10::BIGINT + age_10_12::BIGINT + age_12_14::BIGINT + age_14_16::BIGINT + age_16_18::BIGINT + age_18_21::BIGINT + age_21_23::BIGINT + age_23_25::BIGINT + age_25_30::BIGINT + age_30_40::BIGINT + age_40_50::BIGINT + age_50_60::BIGINT + age_60_plus::BIGINT) <> suspects
