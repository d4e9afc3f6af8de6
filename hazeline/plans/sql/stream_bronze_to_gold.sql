{{bronze_to_gold}}
