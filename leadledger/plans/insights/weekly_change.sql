{{half_even: {{quotient: $1; $2}} - 1; 4}}
