"""Small Ada texts used across tests (written for the tests)."""

DRAIN = '''with Pumps; use Pumps;
procedure Drain (Level : in out Integer) is
   pragma Suppress (Range_Check);
   Port : System.Address := Level'Address;
begin
   -- fixme: valve sticks, TODO later
   while Level > 0 and then Open loop
      if Level = 16#0A# then
         goto Stop;
      elsif Level = 1 then
         null; -- idle
      end if;
   end loop;
   <<Stop>> Log ("goto -- TODO");
exception
   when others => Log ("x"); null;
end Drain;
'''

# Every construct here must be left out of the counts and rules.
EXCLUSIONS = '''package body Shapes is
   type Kind is (A, B);
   type Rec (K : Kind) is record
      case K is
         when A => X : Integer;
         when others => null;
      end case;
   end record;
   type T is interface and I1 and I2;
   E : exception;
   X : System.Address;
   procedure Spec_Only (P : Integer);
   procedure Nothing is null;
   function Twice (V : Integer) return Integer is (V * 2);
   procedure Inst is new Gen;
   use type System.Address;
   use all type Kind;
   for Rec use record K at 0 range 0 .. 7; end record;
   function Get return Ptr is
   begin
      Count := null;
      return null;
   end Get;
   procedure Run is
   begin
      select
         accept Go;
      or
         delay 1.0;
      end select;
      loop
         exit when Done;
      end loop;
   exception
      when Constraint_Error =>
         case Mode is
            when others => null;
         end case;
   end Run;
end Shapes;
'''
