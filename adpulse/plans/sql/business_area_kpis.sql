WITH x AS (SELECT c.*, unnest(list_distinct(ca.areas)) AS area FROM (SELECT *, (substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 25) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 20) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 15) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 10) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 5) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 0) & 31 AS INTEGER) + 1, 1)) AS geohash FROM (SELECT *, CASE WHEN lo_ BETWEEN 73 AND 136 AND la_ BETWEEN 3 AND 53 THEN true ELSE false END AS inbox_ FROM (SELECT *, coalesce(CASE WHEN regexp_matches(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) AS lo_, coalesce(CASE WHEN regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) AS la_ FROM ad_events) a) b WHERE inbox_) c JOIN (SELECT coalesce(c.geohash, r.geohash) AS geohash,
   coalesce(CASE WHEN c.geohash IS NOT NULL THEN list_filter(c.areas, lambda n: coalesce(regexp_matches(n, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)) END, r.r.areas) AS areas,
   c.geohash IS NOT NULL AS cached, r.geohash IS NOT NULL AS replied
 FROM area_cache c FULL OUTER JOIN (SELECT geohash, arg_min({'areas': areas, 'fetched_at': fetched_at}, {'a': -epoch_us(fetched_at), 'lo': long, 'la': lat, 'b': body}) AS r
  FROM (SELECT *, (substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 25) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 20) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 15) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 10) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 5) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 0) & 31 AS INTEGER) + 1, 1)) AS geohash, CASE WHEN json_valid(body) AND json_extract_string(body, '$.status') = '1' THEN coalesce(list_filter(list_transform(CAST(json_extract(body, '$.regeocode.addressComponent.businessAreas') AS JSON[]), lambda a: CASE WHEN json_type(a) = 'OBJECT' THEN json_extract_string(a, '$.name') END), lambda n: coalesce(regexp_matches(n, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)), []) ELSE [] END AS areas FROM geocode_replies WHERE body IS NOT NULL) g GROUP BY geohash) r ON c.geohash = r.geohash) ca ON c.geohash = ca.geohash)
SELECT area,
  count_if(rm_=1)::BIGINT AS firstnum,
  count_if(rm_=1 AND pn_>=2)::BIGINT AS isnum,
  count_if(rm_=1 AND pn_=3)::BIGINT AS truenum,
  count_if(rm_=2 AND eff_=1)::BIGINT AS shownum,
  count_if(rm_=3 AND eff_=1)::BIGINT AS clicknum,
  count_if(eff_=1 AND bill_=1 AND bid_=1)::BIGINT AS bidnum,
  count_if(eff_=1 AND bill_=1 AND bid_=1 AND win_=1 AND pay_<>0)::BIGINT AS winnum,
  sum(CASE WHEN eff_=1 AND bill_=1 AND win_=1 THEN price_ ELSE 0 END)::DOUBLE/1000 AS winprice,
  sum(CASE WHEN eff_=1 AND bill_=1 AND win_=1 THEN pay_ ELSE 0 END)::DOUBLE/1000 AS adpay
FROM (SELECT *, coalesce(requestmode,0) AS rm_, coalesce(processnode,0) AS pn_, coalesce(iseffective,0) AS eff_, coalesce(isbilling,0) AS bill_, coalesce(isbid,0) AS bid_, coalesce(iswin,0) AS win_, coalesce(adorderid,0) AS ord_, coalesce(winprice,0) AS price_, coalesce(adpayment,0) AS pay_ FROM x) t GROUP BY area
