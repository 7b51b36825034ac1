"""Row scopes and effective permissions for any number of logins and grants."""
from certloom.plans import access
from certloom.sources.tables import Tables


def test_permissions_without_grants_and_with_very_many(spark):
    principals = spark.createDataFrame([("x", "R"), ("y", "dbo")], "login string, role_name string")
    schema = "role_name string, object_name string, action_name string, effect string"
    none = Tables.from_frames(spark, {"principals": principals, "role_grants": spark.createDataFrame([], schema)})
    assert access.effective_permissions(none).count() == 0
    grants = spark.range(12_000).selectExpr(
        "'R' as role_name", "concat('t', id) as object_name", "'SELECT' as action_name",
        "if(id = 5, 'DENY', 'GRANT') as effect",
    )
    many = access.effective_permissions(Tables.from_frames(spark, {"principals": principals, "role_grants": grants}))
    assert many.select("login", "verdict").distinct().count() == 3
    assert many.count() == 24_000
