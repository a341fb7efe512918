-- Units sold times price per row, without the discount.
SELECT row_id, CAST(units_sold * price AS DECIMAL(38,6)) AS revenue FROM stock_obs
