trunc(coalesce({{cell_number: $1}}, 0))::BIGINT
